"""Limit the memory use of Python tasks by sizing Arrow batches in bytes rather than rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 * 2**20
_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 256


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MiB of `text`. Larger individual values are not split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.unique(end_offsets // _SLICE_BYTES, return_index=True)[
            1
        ].tolist()
        for start, stop in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch[start:stop]


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches of about 4 MiB, estimating row size from the binary `payload_field`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[payload_field]) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
