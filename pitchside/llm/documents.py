"""Shared helpers for document operators: tokenisation, document keys and joining results back to documents.

A document is a row with `doc_id` and `text`. Rows that match on both are duplicates of the same document. Rows with
different text are different documents, even if their ids are equal or null.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pitchside.llm.bloom import BlockedBloomFilter
from pitchside.sources.tables import get_table_path

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a run of letters and digits in any script.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def read_corpus_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read `<base_dir>/<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(get_table_path(base_dir, table_name))


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def extract_terms(text_col: str) -> Column:
    """Extract the lower-cased terms from a text column, preserving their order."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(TERM_PATTERN), 0)


def document_key() -> Column:
    """Build the non-null `document` key from the id and a hash of the text. It sorts by id, nulls first."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("hash")
    ).alias("document")


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def explode_keyed(df: DataFrame, key: Column, values: Column) -> DataFrame:
    """Explode `values` into (`key`, `position`, `value`) rows. A null or empty array yields one all-null row.

    With a plain `explode`, the generated code re-evaluates the key for every element, which takes quadratic time if
    the key is the hash of a long text. Zipping the key into the exploded array avoids this.
    """
    zip_expr = "arrays_zip(array_repeat(key, size(value)), value)"
    exploded_df = df.select(key.alias("key"), values.alias("value")).selectExpr(
        f"posexplode_outer({zip_expr})"
    )
    return exploded_df.selectExpr("col.`0` AS key", "pos AS position", "col.value")


def split_by_possible_match(
    docs_df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into definite misses and possible matches using a Bloom filter on `lookup_df.document`.

    Both have columns (`document`, `row`). Joining to a small subset of the corpus need only shuffle possible matches.
    """
    bloom_filter = BlockedBloomFilter.of(lookup_df, "document")
    keyed_df = docs_df.select(document_key(), row_struct())
    return bloom_filter.misses(keyed_df), bloom_filter.possible_hits(keyed_df)


def compute_text_metrics(
    docs_df: DataFrame,
    metrics_fn: Callable[[bytes], tuple],
    fields: str,
    *passthrough_cols: Column,
) -> DataFrame:
    """Return `passthrough_cols` plus the `fields` that `metrics_fn` computes per UTF-8 text. Null counts as empty."""
    metrics_schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(metrics_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metrics = pa.array(
                [metrics_fn(text.as_py() or b"") for text in batch["text"]], arrow_type
            )
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                passthrough.columns + metrics.flatten(),
                passthrough.schema.names + metrics_schema.names,
            )

    input_df = docs_df.select(*passthrough_cols, F.col("text").cast("binary"))
    return input_df.mapInArrow(
        process_batches,
        StructType(input_df.drop("text").schema.fields + metrics_schema.fields),
    )
