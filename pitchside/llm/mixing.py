"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, and the weights determine each source's target size and sampling rate. Every document is
then emitted floor(rate) times, plus once more with probability equal to the fractional part. Sampling is based on a
hash of the document id, so it is deterministic across reruns and task retries. The documents are not shuffled as long
as the rates table is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.llm.documents import row_struct
from pitchside.operators.joins import lookup_join
from pitchside.operators.scan import OrderedGroups, RunningSum

_DRAW_BITS = 53


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum document sizes, in words or tokens, into a `source_size` for each `source`, including the null source."""
    return materialize(
        docs.groupBy("source").agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
        )
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a `weight` round-robin, in code-point order of the source names with nulls last."""
    with_sort_keys = sources.selectExpr(
        "*", "source IS NULL AS unnamed", "coalesce(source, '') AS name"
    )
    ranked = (
        OrderedGroups.whole(with_sort_keys, ["unnamed", "name"])
        .scan(rank=RunningSum("1", inclusive=False))
        .rows()
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def repetition_rates(
    sources: DataFrame, volume: float = 1.5, max_rate: float = 2.0
) -> DataFrame:
    """Compute the `target` size and sampling `rate` of each source (`source`, `source_size`, `weight`).

    A budget of `volume` times the total size is allocated by weight. Each target is capped at `max_rate` times the
    source's size, and the excess is redistributed until no source exceeds its cap. A source with no size or no positive
    weight gets a target of zero. If all other sources are capped, the mix falls short of the budget.
    """
    with_caps = sources.selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"{max_rate}D * source_size AS most",
    )
    with_caps = materialize(with_caps)
    total_size, total_weight = with_caps.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    # Water-filling: sources reach their caps in order of cap / weight. Capping the first k and allocating the rest
    # underestimates the share per unit of weight unless k is correct, so the true share is the maximum over all k.
    active = with_caps.filter("weight > 0").selectExpr(
        "*", "most / weight AS full_at", "to_json(struct(source)) AS tie"
    )
    prefix_sums = {
        "spent": RunningSum("most", inclusive=False),
        "weight_spent": RunningSum("weight", inclusive=False),
    }
    scanned = OrderedGroups.whole(active, ["full_at", "tie"]).scan(**prefix_sums).rows()
    remaining_weight = F.greatest((total_weight or 0) - F.col("weight_spent"), "weight")
    share = (
        scanned.agg(
            F.max((volume * (total_size or 0) - F.col("spent")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    targets = with_caps.select(
        "source",
        "source_size",
        F.least("most", share * F.col("weight")).alias("target"),
    )
    return targets.selectExpr(
        "*",
        f"least(coalesce(try_divide(target, source_size), 0D), {max_rate}D) AS rate",
    )


def with_rate(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each document's `doc_id` and `row` to its source's `source_size`, `target`, `rate` and optional `seed`."""
    source_key = F.to_json(F.struct("source")).alias("source_key")
    keyed_docs = docs.select(source_key, F.col("doc_id").cast("bigint"), row_struct())
    rate_lookup = rates.select(
        source_key,
        "source_size",
        "target",
        "rate",
        *{"seed"}.intersection(rates.columns),
    )
    return lookup_join(keyed_docs, rate_lookup, ["source_key"]).drop("source_key")


def _gets_extra_copy(seed: Column) -> Column:
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64("doc_id", seed), 64 - _DRAW_BITS
    ) / float(2**_DRAW_BITS)
    return uniform_draw < F.col("rate") - F.floor("rate")


def with_calibrated_seeds(
    rates: DataFrame,
    doc_sizes: DataFrame,
    seeds: Sequence[int] = range(32),
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a `seed` to each rate so that sampling `doc_sizes` (`doc_id`, `source`, `size`) comes close to the target.

    Independent draws can miss the target widely when a few long documents dominate a source. Each source therefore
    uses the smallest seed whose relative error is within `tolerance`, or else the seed with the smallest error. A
    source with many documents almost always keeps the first seed. For the others, meeting the target takes priority
    over a long document's probability of an extra copy. All seeds are evaluated in one aggregation, and sources
    without documents are dropped.
    """
    extra_target = F.expr("target - floor(rate) * source_size")

    def score_seed(seed: Column) -> Column:
        extra_size = F.sum(
            F.when(_gets_extra_copy(seed), F.col("row.size")).otherwise(0)
        )
        error = F.greatest(
            F.abs(extra_size - extra_target), tolerance * F.col("target")
        )
        return F.struct(error.alias("miss"), seed.alias("seed"))

    best_seed = F.array_min(F.array(*[score_seed(F.lit(seed)) for seed in seeds]))[
        "seed"
    ]
    by_source = with_rate(doc_sizes, rates).groupBy(
        "row.source", "source_size", "target", "rate"
    )
    return materialize(by_source.agg(best_seed.alias("seed")))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample the rows of docs (`doc_id`, `source` and any other columns) at the rate of their source.

    Sampling uses the `seed` column of `rates` if present (see `with_calibrated_seeds`), or else the `seed` argument.

    Copies are identical rows. Text is not inspected, so null, empty and long texts get no special handling. Null is a
    separate source, and sources without a rate are dropped. Rows with the same id, including null, share one random
    draw, so duplicate input rows multiply the number of copies. Empty input gives an empty result.
    """
    has_extra_copy = _gets_extra_copy(
        F.col("seed") if "seed" in rates.columns else F.lit(seed)
    )
    copies = F.array_repeat(
        F.lit(True), F.floor("rate").cast("int") + has_extra_copy.cast("int")
    )
    return with_rate(docs, rates).select("row", F.explode(copies)).select("row.*")
