"""Web archives (WARC, ISO 28500): write them, make whole-file gzip archives seekable, and read them by index.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
`normalise_archives` decompresses it once, rewrites each record as a separate gzip member and adds a sidecar offset
index. This allows random access to records and parallel reads of the same file.
"""

import gzip
import hashlib
import io
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.files import list_names, materialize, qualify_path
from pitchside.llm.batches import batch_rows
from pitchside.llm.storage import make_folder, open_file, publishing
from pitchside.operators.joins import lookup_join

INDEX_SUFFIX = ".index.jsonl"

_INDEX = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_REPORT = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
)
# The standard WARC profile URI for a revisit of an already archived payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_PAGE_BATCH_SIZE = 256


class MalformedArchiveError(ValueError):
    """The decompressed stream is not a sequence of complete WARC records."""


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in upper-case Base32, as used in WARC headers. Ten hex digits map to eight characters."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    payload, digest = page["payload"], page["digest"]
    is_revisit = page["original"] is not None and page["original"] != page["page_id"]
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["original"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 1,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to single-stream gzip archives and return the `path` of each file.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a
    response and the others as revisit records that refer to it. The folder must be empty and on shared storage.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null URL becomes `about:blank`, and whitespace
    and non-ASCII characters in URLs are percent-encoded. A page without an id is never a revisit target. Duplicate rows
    each produce a record. Other columns are ignored, and empty input writes no files.
    """
    folder = qualify_path(pages.sparkSession, folder)
    if list_names(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty.")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        with publishing(path) as file:
            for batch in chain([first_batch], batches):
                for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                    for page in batch.slice(start, _PAGE_BATCH_SIZE).to_pylist():
                        file.write(compressor.compress(_serialize_page(page, date)))
            file.write(compressor.flush())
        yield pa.record_batch({"path": [path]})

    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    df = df.withColumn("digest", payload_digest(F.col("payload")))
    by_digest = df.where(f"length(payload) >= {min_revisit_bytes}").groupBy("digest")
    dups = (
        by_digest.agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    make_folder(folder)
    return materialize(
        lookup_join(df, materialize(dups), ["digest"], "left").mapInArrow(
            write_partition, "path string"
        )
    )


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lower-cased name, or None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError("A record does not start with a WARC version.")
    header = bytearray(line)
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise MalformedArchiveError("A record's header does not end.")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = [field.partition(":") for field in unfolded.split("\n")[1:]]
    return bytes(header + line), {
        name.strip().lower(): value.strip() for name, _, value in pairs
    }


def _record_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record. Large records are never held in memory uncompressed."""
    while parsed := _read_header(stream):
        header, fields = parsed
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise MalformedArchiveError("A record has no readable Content-Length.")
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        remaining_bytes = int(fields["content-length"])
        parts = [compressor.compress(header)]
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise MalformedArchiveError("A record is cut off.")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            (*parts, compressor.compress(_RECORD_END), compressor.flush())
        )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    # The hash prefix prevents collisions between files with the same name in different folders.
    name = (
        f"{hashlib.sha1(source.encode()).hexdigest()[:16]}-{source.rpartition('/')[2]}"
    )
    report = {"source": source, "archive": name, "n_records": 0, "error": None}
    with (
        open_file(source) as file,
        publishing(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        publishing(f"{folder}/{name}") as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=file, mode="rb"), level
            ):
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    **_record_metadata(fields),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                archive.write(member)
                report["n_records"] += 1
        except (MalformedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    return report


def normalise_archives(sources: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the gzipped archive at each `path` with one gzip member per record and a sidecar index.

    Returns the `source`, output file name (`archive`), `n_records` and any `error`. Headers and blocks are preserved
    byte for byte and in order. Each file is streamed by its own task, and reruns produce identical files.

    For corrupt or truncated files, records before the failure are kept and `error` describes the problem. Multi-member
    input is supported, and an empty file produces an empty archive. Paths are deduplicated and null paths are skipped.
    Other columns are ignored, and empty input produces an empty folder.
    """
    folder = qualify_path(sources.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, folder, level)
                for source in batch["path"].tolist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT)

    paths = materialize(sources.select("path").dropna().distinct())
    make_folder(folder)
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "path")
    return materialize(
        partitioned_paths.mapInArrow(normalise_partition, from_arrow_schema(_REPORT))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's record index: `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    return spark.read.schema(_INDEX).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def _parse_record(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WINDOW))
    _, fields = _read_header(stream)
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("page-id", "")
    return {
        **_record_metadata(fields),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
    }


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given `read_index` rows, reading and decompressing only their byte ranges.

    Returns the index columns except `length`, plus `refers_to_record`, `page_id` and the `payload` with HTTP headers
    stripped.
    """
    folder = qualify_path(entries.sparkSession, folder)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, archive_entries in groupby(index_rows, itemgetter("archive")):
            with open_file(f"{folder}/{name}") as archive:
                for entry in archive_entries:
                    yield entry | _parse_record(
                        archive.read_at(entry["length"], entry["offset"])
                    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(iter_records(batches), _RECORD, "payload")

    return entries.select("archive", "offset", "length").mapInArrow(
        fetch_partition, from_arrow_schema(_RECORD)
    )


def page_digests(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response and revisit.

    Size and digest are computed from the archived payload. Revisits use the payload of the referenced response, and
    `refers_to` is that response's page id. All three are null if the referenced response is missing from `records`.
    """
    stat_cols = F.length("payload").cast("bigint").alias("size"), payload_digest(
        F.col("payload")
    ).alias("digest")
    digests = materialize(
        records.select(
            "page_id", "record_type", "record_id", "refers_to_record", *stat_cols
        )
    )
    responses = digests.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size", "digest"
    )
    revisits = digests.where("record_type = 'revisit'").drop("size", "digest")
    revisits = lookup_join(
        revisits,
        originals.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "digest AS payload_digest",
        "record_type",
        "refers_to",
    )
