"""Approximate dashboard metrics that use mergeable sketches to avoid sorting or collecting whole groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.analytics.counters import count_events
from pitchside.analytics.events import deduplicate_events
from pitchside.analytics.register import get_profiles, with_profile
from pitchside.files import materialize
from pitchside.functions import utc
from pitchside.operators.joins import lookup_join
from pitchside.operators.scan import OrderedGroups, previous

# 2^14 registers give a standard error below 1%.
HLL_BITS = 14
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILE_STEPS = 250


def active_players(events: DataFrame) -> DataFrame:
    """Count events and estimate weekly and season-to-date distinct players, per week and event code.

    HLL sketches ignore duplicates, so they are built from the raw events. The window only merges weekly sketches.
    """
    player_events = events.filter("player_id IS NOT NULL").withColumn(
        "week_start", utc.week_start("ts")
    )
    group_keys = ["week_start", "event_code"]
    cumulative_window = Window.partitionBy("event_code").orderBy("week_start")
    estimates = (
        player_events.groupBy(*group_keys)
        .agg(F.hll_sketch_agg("player_id", HLL_BITS).alias("players"))
        .select(
            *group_keys,
            F.hll_sketch_estimate("players").alias("active_players"),
            F.hll_sketch_estimate(
                F.hll_union_agg("players").over(cumulative_window)
            ).alias("players_to_date"),
        )
    )
    return count_events(player_events, group_keys, counters=()).join(
        estimates, group_keys
    )


def estimate_performance_quantiles(
    performances: DataFrame, players: DataFrame
) -> DataFrame:
    """Estimate match performance quantiles per month and role."""
    percentiles = (10, 50, 90, 99)
    quantiles = F.percentile_approx(
        "player_perf", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_profile(
            performances.select("match_id", "player_id", "kickoff", "player_perf"),
            players,
            "player_role",
        )
        .groupBy(utc.month_start("kickoff").alias("month_start"), "player_role")
        .agg(
            F.count("*").alias("n_rows"),
            *[quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
        )
    )


def _percentile_rank(grid_col: str) -> Column:
    return (
        F.size(F.filter(grid_col, lambda quantile: quantile <= F.col("level")))
        / PERCENTILE_STEPS
    )


def estimate_rating_percentiles(ratings: DataFrame, players: DataFrame) -> DataFrame:
    """Estimate the fraction of players rated at or below each player, overall and by role, to within 0.005.

    Each group is summarized as a grid of evenly spaced quantiles, and players are ranked against that grid.
    """
    rated_players = materialize(
        ratings.filter("n_matches >= 1")
        .join(get_profiles(players, "player_role"), "player_id")
        .selectExpr("player_id", "player_role", "rating", "round(rating, 9) AS level")
    )
    probabilities_sql = f"array({', '.join(f'{step / PERCENTILE_STEPS}D' for step in range(1, PERCENTILE_STEPS + 1))})"
    quantile_grid = F.expr(
        f"percentile_approx(level, {probabilities_sql}, {QUANTILE_ACCURACY})"
    )
    # Wrap the role in a struct to make the join key null-safe.
    with_role_key = rated_players.withColumn("role_key", F.struct("player_role"))
    return (
        lookup_join(
            with_role_key,
            with_role_key.groupBy("role_key").agg(quantile_grid.alias("role_grid")),
            ["role_key"],
        )
        .withColumn("overall_grid", rated_players.agg(quantile_grid).scalar())
        .select(
            "player_id",
            "player_role",
            "rating",
            _percentile_rank("overall_grid").alias("overall_share"),
            _percentile_rank("role_grid").alias("role_share"),
        )
    )


def find_frequent_sequences(events: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find within-match action trigrams with a relative frequency of at least `min_support`.

    Actions have low cardinality, so map-side aggregation gives exact counts without a sketch.
    """
    actions = deduplicate_events(
        events, "match_id", "ts", "event_code", "sub_event_code"
    ).selectExpr(
        "event_id",
        "match_id",
        "ts",
        "concat(event_code, ':', coalesce(string(sub_event_code), '')) AS third_action",
    )
    counts = materialize(
        OrderedGroups.of(actions, ["match_id"], ["ts", "event_id"], sizes=events)
        .scan(second_action=previous("third_action"))
        .scan(first_action=previous("second_action"))
        .rows()
        .filter("first_action IS NOT NULL")
        .groupBy("first_action", "second_action", "third_action")
        .agg(F.count("*").alias("est_count"))
    )
    return counts.filter(
        F.col("est_count") / counts.agg(F.sum("est_count")).scalar() >= min_support
    )
