"""Test that load jobs are idempotent and produce the same tables when run incrementally or after a failure."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pitchside.jobs import backfill, exports, feed, monthly, restate
from pitchside.season import Season
from pitchside.sources.store import Store
from tests.comparing import (
    assert_same_rows,
    assert_shared_columns_equal,
    run_reference_sql,
)

pytestmark = pytest.mark.side_by_side

_NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def test_chemistry_load_resumes_after_last_loaded_month_without_earlier_events(
    spark, odd_season, new_folder
):
    store_dir = str(new_folder())
    season = Season(spark, odd_season)
    monthly.load_chemistry_months(
        Store(spark, store_dir), season, until=date(2024, 1, 20)
    )
    assert Store(spark, store_dir).progress[monthly.CHEMISTRY_MONTHS] == ["2023-12-01"]

    pending_matches_df = season.matches.filter(F.col("kickoff") >= _NEW_YEAR)
    season.events = season.events.join(pending_matches_df, "match_id", "left_semi")
    for _ in range(2):
        monthly.load_chemistry_months(Store(spark, store_dir), season)
    store = Store(spark, store_dir)
    assert store.progress[monthly.CHEMISTRY_MONTHS] == [
        "2023-12-01",
        "2024-01-01",
        "2024-02-01",
    ]
    assert_shared_columns_equal(
        store.read(monthly.CHEMISTRY),
        run_reference_sql(odd_season, "chemistry_current"),
    )


def test_incremental_load_skips_earlier_events_and_ranks_only_updated_pairs(
    strained_spark, odd_season, new_folder
):
    season = Season(strained_spark, odd_season)
    matches_df, events_df = monthly.get_pending_matches(season, ["2023-12-01"])
    assert set(events_df.select("match_id").collect()) <= set(
        matches_df.select("match_id").collect()
    )
    assert 0 < events_df.count() < season.events.count()

    store = Store(strained_spark, str(new_folder()))
    monthly.load_chemistry_months(store, season)
    updated_pairs_df = (
        store.read(monthly.CHEMISTRY_VERSIONS)
        .filter("load_month = '2024-02-01'")
        .select("p1", "p2")
    )
    matched_df = store.read_matching(monthly.CHEMISTRY, updated_pairs_df)
    assert (
        matched_df.count()
        == updated_pairs_df.count()
        < store.read(monthly.CHEMISTRY).count()
    )
    plan_above_window, _, plan_below_window = (
        matched_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Window [rank")
    )
    assert "LeftSemi" in plan_below_window and "Join" not in plan_above_window


def test_career_load_resumes_after_last_loaded_month_without_earlier_events(
    spark, odd_season, new_folder
):
    store_dir = str(new_folder())
    season = Season(spark, odd_season)
    monthly.load_career_months(Store(spark, store_dir), season, until=date(2024, 1, 1))
    season.events = season.events.filter(F.col("received_at") >= _NEW_YEAR)
    for _ in range(2):
        monthly.load_career_months(Store(spark, store_dir), season)
    store = Store(spark, store_dir)
    assert_shared_columns_equal(
        store.read(monthly.CAREERS), run_reference_sql(odd_season, "career_totals")
    )
    assert_shared_columns_equal(
        store.read(monthly.CAREER_VERSIONS),
        run_reference_sql(odd_season, "merge_career_monthly"),
    )


def test_backfill_overwrites_previous_and_failed_runs(
    spark, sample_season, odd_season, new_folder
):
    store = Store(spark, str(new_folder()))
    backfill.rebuild_season(store, Season(spark, sample_season))

    # Without headers, the run fails after writing the match counters.
    season = Season(spark, odd_season)
    incomplete_season = Season(spark, str(new_folder()))
    incomplete_season.events, incomplete_season.players = season.events, season.players
    with pytest.raises(AnalysisException):
        backfill.rebuild_season(store, incomplete_season)
    assert_same_rows(
        store.read(backfill.MATCH_COUNTERS),
        run_reference_sql(sample_season, "match_counters"),
    )

    backfill.rebuild_season(store, season)
    for table, reference_query in [
        (backfill.MATCH_COUNTERS, "match_counters"),
        (backfill.MATCH_PERFORMANCE, "match_performance"),
        (backfill.RATING_HISTORY, "rating_history"),
        (backfill.RATED_PROFILES, "career_totals"),
        (backfill.RATED_PROFILES, "rating_current"),
        (backfill.PAIR_CHEMISTRY, "chemistry_current"),
    ]:
        assert_shared_columns_equal(
            store.read(table), run_reference_sql(odd_season, reference_query)
        )


def test_restatement_updates_provisional_rating_history_to_final(
    spark, odd_season, new_folder
):
    store = Store(spark, str(new_folder()))
    season = Season(spark, odd_season)
    restate.rate_provisionally(store, season)
    for _ in range(2):
        restate.restate_ratings(store, season)
        assert_same_rows(
            store.read(backfill.RATING_HISTORY),
            run_reference_sql(odd_season, "rating_history"),
        )


@pytest.mark.parametrize(
    ("ingest", "table", "definition"),
    [
        (feed.ingest_events, feed.EVENTS, "ingest_feed_events"),
        (feed.ingest_headers, feed.TEAM_SHEETS, "ingest_feed_headers"),
    ],
)
def test_ingest_deduplicates_overlapping_batches(
    spark, odd_season, new_folder, ingest, table, definition
):
    store_dir = str(new_folder())
    lines_df = Season(spark, odd_season).table("feed_lines")
    for batch_filter in ("line_no < 2000", "line_no > 1000", "true"):
        ingest(Store(spark, store_dir), lines_df.filter(batch_filter))
    assert_same_rows(
        Store(spark, store_dir).read(table), run_reference_sql(odd_season, definition)
    )


def test_routing_preserves_all_non_blank_lines(spark, odd_season, new_folder):
    store = Store(spark, str(new_folder()))
    lines_df = Season(spark, odd_season).table("feed_lines")
    feed.route_lines(store, lines_df)
    routed_df = lines_df.join(
        store.read(feed.ROUTES).select("line_no", "kind"), "line_no"
    )
    assert_same_rows(
        store.read(feed.EVENT_LINES), routed_df.filter("kind = 'event'").drop("kind")
    )
    assert_same_rows(
        store.read(feed.HEADER_LINES), routed_df.filter("kind = 'header'").drop("kind")
    )
    assert_same_rows(
        store.read(feed.QUARANTINE),
        routed_df.filter("kind NOT IN ('event', 'header', 'blank')"),
    )


def test_player_export_merge_is_idempotent(spark, odd_season, new_folder):
    store = Store(spark, str(new_folder()))
    season = Season(spark, odd_season)
    exports.load_register(store, season.players)
    for _ in range(2):
        exports.merge_players(store, season.table("player_csv"))
    assert store.read(exports.LAST_MERGE).isEmpty()
    assert store.read(exports.REJECTED_PLAYER_LINES).count() == 4
    assert_shared_columns_equal(
        store.read(exports.PROFILES),
        run_reference_sql(odd_season, "merge_player_export"),
    )
