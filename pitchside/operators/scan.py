"""Skew-tolerant running aggregates (prefix scans) over ordered groups.

A standard window function sends an entire group to one task, so it is used directly only for non-skewed
groups. Skewed groups are range-partitioned into blocks of consecutive rows. Each block is scanned
independently, and one partial aggregate per block propagates the running value across block boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.skew import SPLITS_PER_TASK, find_heavy_keys, join_bounded
from pitchside.session import heavy_key_rows, shuffle_partitions

MAX_BLOCKS = 16_384

_BLOCK = "_block"
_SAMPLES_PER_BLOCK = 16
_MIN_BLOCK_ROWS = 500
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _cumulative_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a SQL expression, including the current row if `inclusive`; 0 for an empty frame."""

    value: str
    inclusive: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Return the cumulative sum over the window."""
        return F.coalesce(
            F.expr(f"sum({self.value})").over(
                _cumulative_frame(window, self.inclusive)
            ),
            F.lit(0),
        )

    def summarize(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one block."""
        return F.expr(f"sum({self.value})")

    def resume(self, prefix: Column, local: Column) -> Column:
        """Combine the aggregate of the preceding blocks with the running value within the current block."""
        return F.coalesce(prefix + local, local)


@dataclass(frozen=True)
class LastValue:
    """Last non-null value of a SQL expression (forward fill), including the current row if `inclusive`."""

    value: str
    inclusive: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Return the forward-filled value over the window."""
        return F.expr(f"last({self.value}, true)").over(
            _cumulative_frame(window, self.inclusive)
        )

    def summarize(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one block."""
        return F.expr(
            f"max_by({self.value}, struct({', '.join(order)})) FILTER (WHERE ({self.value}) IS NOT NULL)"
        )

    def resume(self, prefix: Column, local: Column) -> Column:
        """Combine the aggregate of the preceding blocks with the running value within the current block."""
        return F.coalesce(local, prefix)


RunningAggregate = RunningSum | LastValue


def previous(value: str) -> LastValue:
    """Return an aggregate for the last non-null value before the current row."""
    return LastValue(value, inclusive=False)


def _assign_range_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    num_blocks: int,
    ref_df: DataFrame,
    ref_count: int,
) -> DataFrame:
    """Assign block ids using ranges of `columns` that evenly split `ref_df`, which has about `ref_count` rows.

    The bounds are sampled once and embedded as a literal, so they are identical across tasks and retries.
    """
    sort_key = F.struct(*columns)
    num_blocks = min(num_blocks, MAX_BLOCKS)
    sample_df = ref_df.select(sort_key.alias("at")).sample(
        min(1.0, _SAMPLES_PER_BLOCK * num_blocks / ref_count), seed=0
    )
    stride = max(1, min(_SAMPLES_PER_BLOCK, ref_count // num_blocks))
    bounds_df = sample_df.agg(
        F.expr(
            f"filter(sort_array(collect_set(at)), (at, i) -> (i + 1) % {stride} = 0) AS bounds"
        )
    )
    bounds_json, num_bounds = bounds_df.select(
        F.to_json("bounds", _EXACT_JSON), F.size("bounds")
    ).first()
    bounds = F.from_json(
        F.lit(bounds_json), bounds_df.schema["bounds"].dataType, _EXACT_JSON
    )

    # Unroll the binary search into one projection per step to keep it within whole-stage codegen.
    rows = rows.withColumn(_BLOCK, F.lit(0))
    for power in reversed(range(num_bounds.bit_length())):
        candidate = F.col(_BLOCK) + 2**power
        rows = rows.withColumn(
            _BLOCK,
            F.when(sort_key > F.get(bounds, candidate - 1), candidate).otherwise(
                F.col(_BLOCK)
            ),
        )
    return rows


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({name: agg.over(window) for name, agg in columns.items()})


def _scan_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    block_keys = [*keys, _BLOCK]
    partials_df = rows.groupBy(*block_keys).agg(
        *[agg.summarize(order).alias(name) for name, agg in columns.items()]
    )
    prefix_aggs = {
        name: replace(agg, value=name, inclusive=False) for name, agg in columns.items()
    }
    # A group's first block needs no prefix, so there is at most one row per block boundary.
    prefixes_df = (
        _scan(
            partials_df,
            keys,
            [_BLOCK],
            {**prefix_aggs, "_earlier_blocks": RunningSum("1", inclusive=False)},
        )
        .filter("_earlier_blocks > 0")
        .select(*block_keys, F.struct(*columns).alias("_carried"))
    )
    combined = {
        name: agg.resume(F.col(f"_carried.{name}"), F.col(name))
        for name, agg in columns.items()
    }
    return (
        join_bounded(_scan(rows, block_keys, order, columns), prefixes_df, block_keys)
        .withColumns(combined)
        .drop("_carried")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique within each group.

    For example: `OrderedGroups.of(passes, ["player_id"], ["ts", "event_id"]).scan(pass_no=RunningSum("1")).rows()`.
    Both constructors accept `sizes`, a cheaper DataFrame with a similar distribution of the key and order columns.
    """

    parts: Sequence[DataFrame]
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: DataFrame | None = None,
    ) -> Self:
        """Group rows by key. Skewed groups are split into blocks and materialized, as each scan reads them twice."""
        sizes = rows if sizes is None else sizes
        heavy = find_heavy_keys(sizes, keys)
        if heavy is None:
            return cls([rows], keys, order)
        blocks_df = _assign_range_blocks(
            heavy.only(rows),
            [*keys, *order],
            heavy.total_pieces,
            heavy.only(sizes),
            heavy.total_rows,
        )
        return cls([heavy.without(rows), materialize(blocks_df)], keys, order)

    @classmethod
    def whole(
        cls, rows: DataFrame, order: Sequence[str], sizes: DataFrame | None = None
    ) -> Self:
        """Treat all rows as one ordered group, split into blocks if there are enough rows for at least two."""
        sizes = rows if sizes is None else sizes
        row_count = sizes.count()
        min_block_rows = min(_MIN_BLOCK_ROWS, heavy_key_rows(rows.sparkSession))
        num_blocks = min(
            SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession),
            row_count // min_block_rows,
        )
        return cls(
            [
                (
                    rows
                    if num_blocks < 2
                    else _assign_range_blocks(rows, order, num_blocks, sizes, row_count)
                )
            ],
            [],
            order,
        )

    def scan(self, *extra_keys: str, **columns: RunningAggregate) -> Self:
        """Add running aggregate columns, which later scans can use without reshuffling the rows.

        Aggregates reset whenever an `extra_keys` column changes. These columns must be non-decreasing within a group.
        """
        keys = [*self.keys, *extra_keys]
        parts = [
            (_scan_blocks if _BLOCK in part.columns else _scan)(
                part, keys, self.order, columns
            )
            for part in self.parts
        ]
        return replace(self, parts=parts)

    def derive(self, **columns: str) -> Self:
        """Add or replace columns, given as SQL expressions, between two scans."""
        derived = {name: F.expr(sql) for name, sql in columns.items()}
        return replace(self, parts=[part.withColumns(derived) for part in self.parts])

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the added columns."""
        return reduce(DataFrame.unionByName, [part.drop(_BLOCK) for part in self.parts])


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    fact_order: tuple[str, str],
    fact_sizes: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Join each probe row to the running aggregates of strictly earlier facts with the same join key.

    `probe_order` and `fact_order` are (time, tie-breaker id) pairs. Both sides are unioned into one timeline, so
    the cost scales with the sum of their sizes, whereas a range join scales with their product on a skewed key.
    `fact_sizes` is an optional cheaper DataFrame for skew estimation that contains the facts of all heavy keys.
    """

    def add_sort_keys(
        rows: DataFrame, order: tuple[str, str], is_fact: bool
    ) -> DataFrame:
        return rows.selectExpr(
            "*", f"{order[0]} AS _time", f"{is_fact} AS _is_fact", f"{order[1]} AS _id"
        )

    timeline, sizes = [
        add_sort_keys(probes, probe_order, False).unionByName(
            add_sort_keys(rows, fact_order, True), True
        )
        for rows in (facts, facts if fact_sizes is None else fact_sizes)
    ]
    scanned_df = (
        OrderedGroups.of(timeline, keys, ["_time", "_is_fact", "_id"], sizes)
        .scan(**columns)
        .rows()
    )
    return scanned_df.filter("NOT _is_fact").select(*probes.columns, *columns)
