"""Fact-to-dimension joins that handle skewed join keys.

Spark's built-in skew handling does not apply when the dimension comes directly from an aggregation on the join
key, which is the usual case here: first header per match, first record per player, sum per pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from pitchside.operators.skew import find_heavy_keys, fits_broadcast

_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType)
# 67 million bits, giving a false positive rate of about 1.5% for one million keys.
_BITMAP_WORDS = 2**20


class SaltedFacts:
    """A fact table whose skewed keys are salted across partitions, reusable for multiple joins on those keys.

    Identical rows get the same salt, so deduplicate or aggregate them first. `sizes` is an optional, cheaper
    DataFrame with roughly the same key frequencies as `facts`, used to detect skew.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
    ):
        self._facts = facts
        self._keys = list(keys)
        self._heavy = find_heavy_keys(facts if sizes is None else sizes, keys)

    def join(
        self, dimension: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join (inner, left, semi or anti) with an optional hint, replicating dimension rows only for skewed keys."""

        def apply_hint(df: DataFrame) -> DataFrame:
            return df.hint(strategy) if strategy else df

        if self._heavy is None:
            return self._facts.join(apply_hint(dimension), self._keys, how)
        # The salt must be deterministic across task retries, so hash only columns with exact types. Doubles are
        # excluded because their last digits depend on summation order.
        salt_cols = [
            field.name
            for field in self._facts.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        facts = self._heavy.with_pieces(self._facts).withColumn(
            "_salt", F.pmod(F.xxhash64(*salt_cols), "_pieces")
        )
        replicated = self._heavy.with_pieces(dimension).withColumn(
            "_salt", F.expr("explode(sequence(0L, _pieces - 1))")
        )
        return (
            facts.drop("_pieces")
            .join(apply_hint(replicated.drop("_pieces")), [*self._keys, "_salt"], how)
            .drop("_salt")
        )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension using a broadcast join if it fits, otherwise a shuffle join with skewed keys salted."""
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return SaltedFacts(facts, keys, sizes).join(dimension, how)


def prefilter_by_keys(
    facts: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter facts to the keys in `filter_df` without shuffling the facts. Some false positives may remain.

    If the key set is too large to broadcast, it is hashed into a bounded-size bitmap that is broadcast instead.
    """
    filter_df = filter_df.select(
        *[F.col(key).cast(facts.schema[key].dataType) for key in keys]
    )
    if fits_broadcast(filter_df):
        return facts.join(F.broadcast(filter_df), list(keys), "left_semi").select(
            *facts.columns
        )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_idx = f"pmod({key_hash}, {_BITMAP_WORDS})"
    mask = f"shiftleft(1L, int(shiftrightunsigned({key_hash}, 58)))"
    bitmap = filter_df.groupBy(F.expr(f"{word_idx} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return facts.join(
        F.broadcast(bitmap),
        F.expr(f"{word_idx} = _word AND (_bits & {mask}) != 0"),
        "left_semi",
    )


def semi_join(facts: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Run an exact left semi join on all columns of `filter_df`, dropping most unmatched facts before any shuffle."""
    if not fits_broadcast(filter_df):
        facts = prefilter_by_keys(facts, filter_df, filter_df.columns)
        filter_df = filter_df.distinct()
    return lookup_join(facts, filter_df, filter_df.columns, "left_semi").select(
        *facts.columns
    )
