"""Operators that turn a raw text corpus into training data for language models.

| Module          | Purpose                                                                   |
| --------------- | ------------------------------------------------------------------------- |
| `urls`          | Filter pages by host rules and a blocklist of canonical URLs              |
| `warc`          | Write web archives, and make whole-file gzip archives seekable            |
| `quality`       | Reject documents that are statistical outliers by language and source     |
| `toxicity`      | Tag toxic spans and score documents                                       |
| `lines`         | Deduplicate identical and near-identical lines                            |
| `simhash`       | Cluster near-duplicate documents by SimHash fingerprint                   |
| `embeddings`    | Cluster near-duplicate vectors by cosine similarity                       |
| `mixing`        | Upsample or downsample sources to reach target weights                    |
| `packing`       | Pack tokens into sequences, splitting at document and sentence boundaries |
| `records`       | Store token IDs as checksummed records that support random access         |

`queries` applies them to stored tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
