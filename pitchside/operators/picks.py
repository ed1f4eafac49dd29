"""Select the first or top-N rows per group, discarding other rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest `order_col` for each key. `order_col` must be unique within a key."""
    agg_exprs = [
        F.expr(f"min_by({name}, {order_col}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based rank in the `place` column.

    Spark pushes a constant limit on `row_number` down to the map tasks, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {count}")
