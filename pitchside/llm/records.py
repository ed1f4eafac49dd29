"""Read and write token ids as length-delimited binary records, with an offset index for random access.

The output directory contains two files per shard of consecutive documents:

- `shard-N.records`: one record per document, framed as described in `framing`. The payload is the `doc_id` (int64),
  a flag for a non-null `doc_id` (1 byte), the token id width (1 byte), and the token ids. All values are
  little-endian. Token ids use two bytes if they all fit, otherwise four.
- `shard-N.index`: the entry for record i, at byte 24 * i, holds its offset, framed length and token count (3 x uint64).

The Parquet table `manifest` lists the shards. It is committed last, and only the files it lists belong to the dataset.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.files import materialize, qualify_path
from pitchside.llm.batches import batch_rows
from pitchside.llm.framing import CorruptRecordError, RecordFramer
from pitchside.llm.storage import make_folder, open_file, publishing
from pitchside.llm.tokens import EncodedDocument, Encoder, map_encoded_shards
from pitchside.operators.scan import OrderedGroups, RunningSum
from pitchside.session import shuffle_partitions

_HEADER = "<q?B"
_INDEX_ENTRY = "<QQQ"
_MANIFEST = pa.schema(
    {
        "shard": pa.int64(),
        "name": pa.string(),
        "n_records": pa.int64(),
        "n_tokens": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)
_RECORD = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int64(),
        "record_no": pa.int64(),
        "start": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def _serialize(document: EncodedDocument) -> bytes:
    width = 2 if document.ids.max() < 2**16 else 4
    header = struct.pack(
        _HEADER, document.doc_id or 0, document.doc_id is not None, width
    )
    return header + document.ids.astype(f"<u{width}").tobytes()


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = struct.unpack_from(_HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER)
    )


def write_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 16 * 2**20,
) -> None:
    """Tokenize docs (`doc_id`, `text`), append `end_id` to each, and write them in `doc_id` order.

    `output_dir` must be accessible to all executors and must not already contain a manifest. The same rows produce the
    same files on any cluster, so task retries are idempotent.

    A null or empty text produces a record containing only `end_id`, and long texts are not split. Null ids sort first.
    Every row becomes a record, including duplicates, and rows with the same id are ordered by text. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    output_dir = qualify_path(docs.sparkSession, output_dir)

    def write_shard(
        shard: int, documents: Iterator[EncodedDocument]
    ) -> Iterator[pa.RecordBatch]:
        name = f"shard-{shard:06d}"
        framer = RecordFramer()
        manifest_entry = {"shard": shard, "name": name, "n_records": 0, "n_tokens": 0}
        with publishing(f"{output_dir}/{name}.index") as index, publishing(
            f"{output_dir}/{name}.records"
        ) as records:
            for document in documents:
                record = framer.frame(_serialize(document))
                index.write(
                    struct.pack(
                        _INDEX_ENTRY, records.tell(), len(record), len(document.ids)
                    )
                )
                records.write(record)
                manifest_entry["n_records"] += 1
                manifest_entry["n_tokens"] += len(document.ids)
                manifest_entry["last_doc_id"] = document.doc_id
        yield pa.RecordBatch.from_pylist([manifest_entry], _MANIFEST)

    make_folder(output_dir)
    manifest = map_encoded_shards(
        docs, Encoder(tokenizer_file), end_id, shard_bytes, write_shard, _MANIFEST
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def _read_shard(
    input_dir: str, shard: dict, seed: int | None, framer: RecordFramer
) -> Iterator[dict]:
    path = f"{input_dir}/{shard['name']}"
    with open_file(f"{path}.index") as file:
        index_bytes = file.read()
    if len(index_bytes) != shard["n_records"] * struct.calcsize(_INDEX_ENTRY):
        raise CorruptRecordError(
            f"{path}.index does not have the length that the manifest gives it."
        )
    index = np.frombuffer(index_bytes, "<i8").reshape(-1, 3)
    token_offsets = shard["start"] + index[:, 2].cumsum() - index[:, 2]
    order = (
        range(len(index))
        if seed is None
        else np.random.default_rng([seed, shard["shard"]]).permutation(len(index))
    )
    with open_file(f"{path}.records") as file:
        for record_no in order:
            offset, length, n_tokens = index[record_no].tolist()
            try:
                doc_id, token_ids = _deserialize(
                    framer.unframe(file.read_at(length, offset))
                )
                if len(token_ids) != n_tokens:
                    raise CorruptRecordError(
                        "The index gives it another number of ids."
                    )
            except CorruptRecordError as error:
                raise CorruptRecordError(
                    f"Record {record_no} of {path}.records: {error}"
                ) from None
            position = {
                "shard": shard["shard"],
                "record_no": record_no,
                "start": token_offsets[record_no],
            }
            yield {
                "doc_id": doc_id,
                **position,
                "token_ids": token_ids.astype("<u4").tobytes(),
            }


def read_records(
    spark: SparkSession, input_dir: str, seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `shard`, `record_no`, `token_ids` (little-endian uint32) and `start`.

    `start` is the record's global token offset. Records are located through the index and validated; a corrupt record
    fails the job with an error giving its location. With a `seed`, shards and the records within each shard are read
    in a reproducible random order, without a Spark shuffle of the record data.
    """
    input_dir = qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framer = RecordFramer()
        for batch in batches:
            for shard in batch.to_pylist():
                yield from batch_rows(
                    _read_shard(input_dir, shard, seed, framer), _RECORD, "token_ids"
                )

    manifest = spark.read.schema(from_arrow_schema(_MANIFEST)).parquet(
        f"{input_dir}/manifest"
    )
    shards = materialize(
        OrderedGroups.whole(manifest, ["shard"])
        .scan(start=RunningSum("n_tokens", inclusive=False))
        .rows()
    )
    sort_key = F.col("shard") if seed is None else F.xxhash64("shard", F.lit(seed))
    partitioned = shards.repartitionByRange(
        max(1, min(shuffle_partitions(spark), shards.count())), sort_key
    )
    return partitioned.sortWithinPartitions(sort_key).mapInArrow(
        read_partition, from_arrow_schema(_RECORD)
    )
