"""Size estimation and data skew detection. These estimates affect how work is distributed, never the results."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import broadcast_threshold, heavy_key_rows, shuffle_partitions

# A key outside the top 10,000 holds less than 1/10,000 of the rows and is treated as non-skewed.
MAX_HEAVY_KEYS = 10_000
# Splits are hash-partitioned across tasks; several splits per task balance the load despite collisions.
SPLITS_PER_TASK = 4

_SAMPLES_PER_HEAVY_KEY = 1_000
_BYTES_PER_NARROW_ROW = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def join_bounded(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe broadcast join with `small_df`, whose row count must be bounded by a constant."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(
        F.broadcast(small_df.withColumnsRenamed(aliases)), join_condition, how
    ).drop(*aliases.values())


@dataclass(frozen=True)
class HeavyKeys:
    """Up to MAX_HEAVY_KEYS skewed keys, with a split count per key and estimated row and split totals."""

    keys: Sequence[str]
    table: DataFrame
    total_rows: int
    total_pieces: int

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add each key's split count as `_pieces`, which is 1 for non-skewed keys."""
        return join_bounded(df, self.table, self.keys).fillna({"_pieces": 1})

    def only(self, df: DataFrame) -> DataFrame:
        """Keep only rows with a heavy key."""
        return join_bounded(df, self.table, self.keys, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Filter out rows with a heavy key."""
        return join_bounded(df, self.table, self.keys, "left_anti")


def find_heavy_keys(df: DataFrame, keys: Sequence[str]) -> HeavyKeys | None:
    """Return the keys, including null, that have too many rows for one task, or None if there are none.

    Unless the input is too small for skew to matter, this runs a job that reads the key columns and shuffles a sample.
    """
    spark = df.sparkSession
    threshold = heavy_key_rows(spark)
    if estimated_bytes(df) < threshold * _BYTES_PER_NARROW_ROW:
        return None
    fraction = min(1.0, _SAMPLES_PER_HEAVY_KEY / threshold)
    counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / fraction).alias("size"))
    )
    top_keys = (
        counts_df.filter(f"size > {threshold}")
        .orderBy(F.desc("size"))
        .limit(MAX_HEAVY_KEYS)
        .toArrow()
    )
    if not top_keys.num_rows:
        return None
    num_partitions = shuffle_partitions(spark)
    total_rows = sum(top_keys["size"].to_pylist())
    splits_expr = f"{SPLITS_PER_TASK} * least({num_partitions}, ceil(size / {threshold})) AS _pieces"
    splits_df = spark.createDataFrame(top_keys).selectExpr(*keys, splits_expr)
    return HeavyKeys(
        keys,
        splits_df,
        total_rows,
        SPLITS_PER_TASK * min(num_partitions, ceil(total_rows / threshold)),
    )
