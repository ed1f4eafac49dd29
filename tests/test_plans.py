"""Test physical plan properties that determine scalability."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from pitchside.operators.joins import lookup_join
from pitchside.operators.pairs import pairs_within_record
from pitchside.plans import QUERIES
from pitchside.season import Season

pytestmark = pytest.mark.side_by_side


def _explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _get_event_scan(df: DataFrame) -> str:
    (scan,) = [
        node for node in _explain_plan(df).split("\n\n") if "match_events" in node
    ]
    return scan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("fouls_own_goals", {"event_code"}),
        ("event_type_counts", {"event_code"}),
        ("pass_accuracy", {"event_code", "tags"}),
        ("match_performance", {"event_code", "sub_event_code", "tags"}),
        ("events_with_match", {"ts"}),
    ],
)
def test_event_scan_prunes_unused_columns(spark, sample_season, name, columns):
    (output,) = re.findall(
        r"Output \[\d+\]: (.*)", _get_event_scan(QUERIES[name](spark, sample_season))
    )
    assert set(re.findall(r"(\w+)#", output)) == {
        "event_id",
        "match_id",
        "player_id",
        *columns,
    }


def test_event_code_filter_is_pushed_down(spark, sample_season):
    assert "EqualTo(event_code,1)" in _get_event_scan(
        QUERIES["running_duel_efficiency"](spark, sample_season)
    )


@pytest.mark.parametrize(
    "name",
    [
        "event_tags",
        "known_events",
        "unknown_player_events",
        "event_type_counts",
        "events_with_match",
        "match_counters",
        "running_pass_accuracy",
        "substitution_impact",
        "match_delivery_report",
    ],
)
def test_events_are_deduplicated_before_first_shuffle(strained_spark, odd_season, name):
    plan = (
        QUERIES[name](strained_spark, odd_season)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Skip scans with a `_block` column: they read scratch tables that are already deduplicated.
    nodes = re.findall(
        r"Exchange hashpartitioning|Aggregate\(|FileScan parquet \[event_id(?!.*_block)",
        plan,
    )
    scan_parents = {
        parent for parent, node in pairwise(nodes) if node.startswith("FileScan")
    }
    assert scan_parents == {"Aggregate("}


def test_top_n_limit_is_applied_before_shuffle(spark, sample_season):
    assert "row_number(), 4, Partial" in _explain_plan(
        QUERIES["team_of_the_week"](spark, sample_season)
    )


@pytest.mark.parametrize(
    "name",
    [
        "chemistry_current",
        "squad_chemistry_matrix",
        "pair_lookup_as_of",
        "lineup_strength",
        "interleaved_feed",
    ],
)
def test_plan_has_no_cartesian_products_or_python_udfs(spark, sample_season, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        _explain_plan(QUERIES[name](spark, sample_season)),
    )


def test_dimension_is_broadcast_only_within_threshold(spark, sample_season):
    session = spark.newSession()
    season = Season(session, sample_season)
    assert "BroadcastHashJoin" in _explain_plan(
        lookup_join(season.events, season.players, ["player_id"])
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in _explain_plan(
        lookup_join(season.events, season.players, ["player_id"])
    )


def test_lineup_join_runs_separately_from_rating_windows(spark, worked_season):
    plan = _explain_plan(QUERIES["lineup_strength"](spark, worked_season))
    assert "SortMergeJoin" in plan and "Window" not in plan


def test_pairing_partition_count_scales_with_input_size(spark):
    session = spark.newSession()
    n_partitions = 4 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    members_df = session.range(10**9).selectExpr(
        "id DIV 22 AS match_id", "id AS player_id"
    )
    assert f", {n_partitions}), REPARTITION_BY_NUM" in _explain_plan(
        pairs_within_record(members_df, "match_id", "player_id")
    )
