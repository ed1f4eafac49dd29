"""Read raw files (CSV exports, JSON Lines feeds, JSON archives) into the input table schemas."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.files import is_file, materialize
from pitchside.operators.scan import OrderedGroups, RunningSum

# Line numbers are 64-bit, which is enough for 92 million feed files of 100 GB each.
LINE_NUMBERS_PER_FEED_FILE = 10**11

_FEED_FILE_NO_PATTERN = r"(\d+)(?:\.\w+|/part-[^/]*)$"
_ARCHIVE_ID_PATTERN = r"(\d+)/[^/]+$"

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of any size as (`line_no`, `line_text`), numbering lines from 1 in file name order."""
    positioned_lines = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
        "value",
    )
    ordered_lines = OrderedGroups.whole(
        materialize(positioned_lines), ["file_path", "file_block_start", "position"]
    )
    return (
        ordered_lines.scan(line_no=RunningSum("1"))
        .rows()
        .selectExpr("line_no", "value AS line_text")
    )


def _number_lines_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number lines starting at their split's `first_no`. A task reads its splits sequentially, each in line order."""
    current_first_no, next_no = None, 0
    for batch in batches:
        splits = np.split(
            first_nos := batch["first_no"].to_numpy(),
            np.flatnonzero(np.diff(first_nos)) + 1,
        )
        line_numbers = []
        for split in splits:
            if split[0] != current_first_no:
                current_first_no = next_no = split[0]
            line_numbers.append(next_no + np.arange(len(split)))
            next_no += len(split)
        yield pa.record_batch(
            {"line_no": np.concatenate(line_numbers), "line_text": batch["value"]}
        )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream numbered feed files as (`line_no`, `line_text`).

    A feed file has a name such as `17.jsonl`, or is the only file Spark wrote to a folder such as `archive_id=17`.
    Large files are split across tasks. Each split numbers its lines from its byte offset, so line numbers are unique
    and in feed order, but not consecutive.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    file_no = F.regexp_extract(
        "_metadata.file_path", _FEED_FILE_NO_PATTERN, 1
    ).try_cast("bigint")
    offset = F.col("_metadata.file_block_start")
    # A line that starts exactly at a split's offset belongs to the previous split.
    first_no = file_no * LINE_NUMBERS_PER_FEED_FILE + F.when(offset == 0, 1).otherwise(
        offset + 2
    )
    validated_first_no = F.when(
        file_no.isNotNull()
        & (F.col("_metadata.file_size") < LINE_NUMBERS_PER_FEED_FILE),
        first_no,
    ).otherwise(
        F.raise_error(
            F.format_string(
                "The feed file %s has no number or is too large.", "_metadata.file_path"
            )
        )
    )
    lines = reader.text(folder, recursiveFileLookup=True).select(
        validated_first_no.alias("first_no"), "value"
    )
    return lines.mapInArrow(
        _number_lines_within_splits, "line_no bigint, line_text string"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The files `<folder>/<archive_id>/events.json` and `headers.json`, each read whole, as one row per archive."""
    contents = spark.read.text(
        folder,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="{events,headers}.json",
    )
    archive_files = contents.select(
        F.regexp_extract("_metadata.file_path", _ARCHIVE_ID_PATTERN, 1)
        .cast("bigint")
        .alias("archive_id"),
        "_metadata.file_name",
        "value",
    )
    return archive_files.groupBy("archive_id").agg(
        F.expr("max(value) FILTER (WHERE file_name = 'events.json') AS events_json"),
        F.expr("max(value) FILTER (WHERE file_name = 'headers.json') AS headers_json"),
    )


def read_archive(spark: SparkSession, events_file: str, headers_file: str) -> DataFrame:
    """Read two arbitrarily named JSON files as a single archive with ID 1. An empty file is treated as missing."""
    if not (is_file(spark, events_file) and is_file(spark, headers_file)):
        raise ValueError(
            "Name one file of events and one of headers, or else a folder of numbered archives."
        )
    events, headers = [
        spark.read.text(path, wholetext=True) for path in (events_file, headers_file)
    ]
    contents = events.toDF("events_json").unionByName(
        headers.toDF("headers_json"), allowMissingColumns=True
    )
    return contents.selectExpr(
        "1L AS archive_id",
        *[f"first({name}, true) AS {name}" for name in contents.columns],
    )
