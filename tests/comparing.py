"""Helpers for comparing results regardless of row order. Values must match exactly, or within a tolerance for floats."""

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchside.plans.definitions import build_sql
from pitchside.sources.schemas import TABLE_SCHEMAS
from pitchside.sources.tables import get_table_path

TOLERANCE = 1e-9


def run_reference_sql(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named reference query in DuckDB on the season in `folder`, replacing any tables given in `overrides`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name, arrow_table in overrides.items():
            conn.register(table_name, arrow_table)
        for table_name in TABLE_SCHEMAS.keys() - overrides.keys():
            path = get_table_path(folder, table_name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(build_sql(name)).to_arrow_table()


def run_reference_sql_as_pandas(folder: str, name: str) -> pd.DataFrame:
    """Return the result of `run_reference_sql` as a pandas DataFrame."""
    return run_reference_sql(folder, name).to_pandas()


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(
            [list(column) for column in zip(*rows, strict=True)], struct_type.names
        ),
        struct_type,
    )


def _normalise_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_list(column.type):
        return pc.binary_join(column.cast(pa.list_(pa.string())), ",")
    return column


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {name: _normalise_column(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema, including column order, and the same rows in any order."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=TOLERANCE, atol=TOLERANCE
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )[:3]
        actual_rows, expected_rows = (
            table.take(mismatch_indices).to_pylist() for table in (actual, expected)
        )
        assert (
            not mismatch_indices.size
        ), f"{name} differs: {actual_rows} != {expected_rows}"


def assert_shared_columns_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both inputs share at least two columns and have the same rows in those columns."""
    shared_cols = [name for name in expected.column_names if name in actual.columns]
    assert len(shared_cols) >= 2
    assert_same_rows(actual.select(*shared_cols), expected.select(shared_cols))
