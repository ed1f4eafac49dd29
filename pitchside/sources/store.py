"""Plain Parquet result tables with atomic multi-table commits.

Each write adds a folder of Parquet files (a part) without modifying existing files. A commit then publishes a
small JSON manifest that lists every table's parts and the job's progress. Files from an interrupted run appear
in no manifest and are never read, so jobs are safe to retry.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside import files
from pitchside.operators.joins import SaltedFacts, semi_join
from pitchside.operators.skew import estimated_bytes
from pitchside.session import bucket_bytes

PARTS_PER_COMPACTION = 16
MAX_BUCKETS = 2**16

_COMMITS_PER_FOLDER = 1_000
# Key sets above this size are broadcast only if the filtered table is at least _FILTERED_TABLE_RATIO times as large.
_SMALL_KEY_SET_BYTES = 2**18
_FILTERED_TABLE_RATIO = 32
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema and write semantics.

    Attributes:
        key: Optional upsert key. Newer rows replace all older rows with the same key.
        merges: SQL aggregates, one per non-key column, that merge rows with the same key instead of replacing them.
            A job can then write deltas, one row per key, without reading existing data.
        found_by: Integer lookup columns. Large parts are hash-partitioned on them.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merges: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()


def build_sum_merges(*columns: str) -> tuple[str, ...]:
    """Build `merges` expressions that sum each of the columns."""
    return tuple(f"sum({name}) AS {name}" for name in columns)


def _compute_bucket_id(table: Table, num_buckets: int) -> Column:
    return F.pmod(
        F.xxhash64(*[F.col(name).cast("bigint") for name in table.found_by]),
        F.lit(num_buckets),
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys_df`. Large key sets use a shuffle join instead of a broadcast."""
    if estimated_bytes(keys_df) <= max(
        _SMALL_KEY_SET_BYTES, estimated_bytes(df) // _FILTERED_TABLE_RATIO
    ):
        return semi_join(df, keys_df)
    return (
        SaltedFacts(df, keys_df.columns)
        .join(keys_df.distinct(), "left_semi", "merge")
        .select(*df.columns)
    )


class Snapshot:
    """A point-in-time view of the tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str, state: dict):
        self.spark = spark
        self.folder = folder
        self.state = state

    @property
    def progress(self) -> dict:
        """The job's metadata about the input it has processed."""
        return self.state["progress"]

    def tables(self) -> dict[str, Table]:
        """Return the tables written so far, keyed by name."""
        return {
            name: Table(
                name,
                entry["schema"],
                *[tuple(entry[field]) for field in ("key", "merges", "found_by")],
            )
            for name, entry in self.state["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.state["tables"]

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been written."""
        return self._current(table, self.part_folders(table))

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of `keys_df` on all its columns.

        These columns must include `found_by` and must not be changed by upserts. Bucketed parts are pruned to the
        matching buckets, and stored rows are filtered before any shuffle unless a large fraction is requested.
        """
        parts, folders = self._parts(table), []
        if any(part["buckets"] > 1 for part in parts):
            hashes = [
                row[0]
                for row in keys_df.select(_compute_bucket_id(table, MAX_BUCKETS))
                .distinct()
                .collect()
            ]
        for part, folder in zip(parts, self.part_folders(table), strict=True):
            if part["buckets"] == 1:
                folders.append(folder)
            else:
                bucket_paths = sorted(
                    {
                        f"{folder}/_bucket={key_hash % part['buckets']}"
                        for key_hash in hashes
                    }
                )
                folders += [
                    path for path in bucket_paths if files.exists(self.spark, path)
                ]
        return self._current(table, folders, keys_df)

    def part_folders(self, table: Table) -> list[str]:
        """Return the Parquet folders that make up the table, oldest first."""
        return [f"{self.folder}/{part['path']}" for part in self._parts(table)]

    def _parts(self, table: Table) -> list[dict]:
        return self.state["tables"][table.name]["parts"] if self.has(table) else []

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _current(
        self, table: Table, folders: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        df = self._scan(f"{table.schema}, _write_no bigint", folders)
        df = df if keys_df is None else _filter_by_keys(df, keys_df)
        if not table.key or len(folders) == 1:
            return df.drop("_write_no")
        if table.merges:
            return (
                df.groupBy(*table.key)
                .agg(*map(F.expr, table.merges))
                .select(*df.columns[:-1])
            )
        recency_rank = (
            f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _write_no DESC)"
        )
        return (
            df.selectExpr("*", f"{recency_rank} AS _age")
            .filter("_age = 1")
            .drop("_write_no", "_age")
        )


class Transaction(Snapshot):
    """A snapshot that reads its own writes, which stay invisible to other readers until the commit."""

    def add(
        self, table: Table, df: DataFrame, also_into: Table | None = None
    ) -> DataFrame:
        """Append the rows, or upsert them if the table has a key, and return them as written.

        `also_into` is a table with a subset of the columns, which references the same files without a second write.
        """
        part = self._write(table, df, level=0)
        for target in filter(None, (table, also_into)):
            parts = self._compacted(target, [*self._parts(target), part])
            self.state["tables"][target.name] = {**asdict(target), "parts": parts}
        return self._scan(table.schema, [f"{self.folder}/{part['path']}"])

    def replace(
        self, table: Table, df: DataFrame, also_into: Table | None = None
    ) -> DataFrame:
        """Overwrite `table` with `df`. Otherwise behaves like `add`."""
        self.clear(table)
        return self.add(table, df, also_into)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self.state["tables"][table.name] = {**asdict(table), "parts": []}

    def _write(self, table: Table, df: DataFrame, level: int) -> dict:
        self.state["writes"] += 1
        path = f"{table.name}/{uuid.uuid4().hex}"
        typed_df = df.to(StructType.fromDDL(table.schema)).selectExpr(
            "*", f"{self.state['writes']}L AS _write_no"
        )
        typed_df.write.parquet(f"{self.folder}/{path}")
        part = {"path": path, "level": level, "buckets": 1}
        return self._in_buckets(table, part) if table.found_by else part

    def _in_buckets(self, table: Table, part: dict) -> dict:
        """Return the part if it fits in one bucket, or else write and return a copy with a power-of-two bucket count."""
        df = self._scan(
            f"{table.schema}, _write_no bigint", [f"{self.folder}/{part['path']}"]
        )
        num_buckets = min(
            MAX_BUCKETS,
            2 ** (estimated_bytes(df) // bucket_bytes(self.spark)).bit_length(),
        )
        if num_buckets == 1:
            return part
        path = f"{table.name}/{uuid.uuid4().hex}"
        bucketed_df = df.withColumn(
            "_bucket", _compute_bucket_id(table, num_buckets)
        ).hint("rebalance", "_bucket")
        bucketed_df.write.parquet(f"{self.folder}/{path}", partitionBy="_bucket")
        return part | {"path": path, "buckets": num_buckets}

    def _compacted(self, table: Table, parts: list[dict]) -> list[dict]:
        """Compact consecutive parts at the same compaction level into one, so that n commits leave O(log n) parts."""
        while (
            len(parts) >= PARTS_PER_COMPACTION
            and parts[-PARTS_PER_COMPACTION]["level"] == parts[-1]["level"]
        ):
            older_parts, parts_to_compact = (
                parts[:-PARTS_PER_COMPACTION],
                parts[-PARTS_PER_COMPACTION:],
            )
            df = self._current(
                table, [f"{self.folder}/{part['path']}" for part in parts_to_compact]
            )
            parts = [
                *older_parts,
                self._write(
                    table, df.hint("rebalance"), parts_to_compact[0]["level"] + 1
                ),
            ]
        return parts


class Store(Snapshot):
    """The tables under one folder as of its latest commit. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder.rstrip("/"),
            {"version": 0, "writes": 0, "progress": {}, "tables": {}},
        )
        # Commits are grouped 1,000 per folder, so opening a store takes two small listings even with a long history.
        for name in reversed(files.list_names(spark, f"{self.folder}/_commits")):
            commit_folder = f"{self.folder}/_commits/{name}"
            if commits := [
                commit
                for commit in files.list_names(spark, commit_folder)
                if commit.endswith(".json")
            ]:
                self.state = json.loads(
                    files.read_text(spark, f"{commit_folder}/{commits[-1]}")
                )
                break

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes and progress if it exits without an error.

        Scratch tables created inside the block are scoped to it. The commit raises FileExistsError if another
        writer has committed since this store was opened. See `files.drafting` for the file systems on which this
        conflict detection also covers simultaneous commits.
        """
        version = self.state["version"] + 1
        transaction = Transaction(
            self.spark, self.folder, {**deepcopy(self.state), "version": version}
        )
        with files.scratch_scope(self.spark):
            yield transaction
        commit_path = f"{self.folder}/_commits/{version // _COMMITS_PER_FOLDER:09d}/{version:012d}.json"
        files.write_text_atomically(
            self.spark, commit_path, json.dumps(transaction.state)
        )
        self.state = transaction.state
        _log.info(
            "Committed version %d of %s with progress %s",
            version,
            self.folder,
            self.progress,
        )

    def unused_parts(self) -> list[str]:
        """Return part folders not referenced by the latest commit. Safe to delete once no reader or writer is active."""
        tables = self.tables()
        referenced_paths = {
            part["path"] for table in tables.values() for part in self._parts(table)
        }
        all_paths = [
            f"{name}/{part}"
            for name in tables
            for part in files.list_names(self.spark, f"{self.folder}/{name}")
        ]
        return [
            f"{self.folder}/{path}"
            for path in all_paths
            if path not in referenced_paths
        ]
