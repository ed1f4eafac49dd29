"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries, stops or failures."""

import json
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchside.functions.events import FOUL, PASS
from pitchside.jobs.backfill import RATING_HISTORY, rebuild_season
from pitchside.season import Season
from pitchside.session import BUCKET_BYTES
from pitchside.sources.store import Table
from pitchside.sources.tables import get_table_path
from pitchside.streaming import JOBS, matches, metrics, players, ratings
from pitchside.streaming.inputs import LiveInput
from pitchside.streaming.job import BEHIND_HORIZON
from pitchside.streaming.season import BACKFILLED_EVENT_RANGES
from tests.comparing import assert_same_rows, run_reference_sql
from tests.seasons import (
    KICKOFF,
    SCHEMAS,
    make_event,
    make_header,
    add_row_numbers,
    make_team,
    write_season,
)

pytestmark = pytest.mark.side_by_side

# Maps each job to its streaming source tables and their required sort keys. Without sort keys, rows arrive unordered.
_FEED = {"feed_lines": ["line_no"]}
_ANY_EVENTS = {"match_events": []}
STREAMED_TABLES_BY_JOB = {
    "season": _FEED,
    "from-backfill": _FEED,
    "player-profiles": _FEED,
    "chemistry": _FEED,
    "match-ratings": _FEED,
    "running-metrics": _FEED,
    "match-metrics": _FEED,
    "finalised-matches": {"match_events": ["received_at"]},
    "team-totals": {"match_events": [], "match_headers": ["header_no"]},
    "foul-alerts": {"match_events": ["seq", "event_id"]},
    "match-momentum": _ANY_EVENTS,
    "player-bursts": _ANY_EVENTS,
    "top-scorers": _ANY_EVENTS,
    "feed-lag": _ANY_EVENTS,
}


class IncrementalSeasonWriter:
    """Copy a season, writing static tables up front and streamed tables one chunk at a time."""

    def __init__(
        self, season: str, folder: Path, streamed_tables: dict[str, list[str]]
    ):
        self.folder = str(folder)
        self._followed = {}
        for name in SCHEMAS:
            rows = pq.read_table(get_table_path(season, name))
            Path(get_table_path(self.folder, name)).mkdir()
            if name in streamed_tables:
                sort_keys = [(column, "ascending") for column in streamed_tables[name]]
                self._followed[name] = rows.sort_by(sort_keys) if sort_keys else rows
            else:
                self.add(name, "whole", rows)

    def add(self, name: str, file_stem: str, rows: pa.Table) -> None:
        staging_path = Path(self.folder, "draft")
        pq.write_table(rows, staging_path)
        staging_path.rename(
            Path(get_table_path(self.folder, name), f"{file_stem}.parquet")
        )

    def deliver(self, chunk_index: int, of: int) -> None:
        for name, rows in self._followed.items():
            self.add(
                name,
                f"piece{chunk_index}",
                rows[
                    len(rows) * chunk_index // of : len(rows) * (chunk_index + 1) // of
                ],
            )


def _compute_expected_after_backfill(season: str) -> pa.Table:
    """Compute expected results in plain Python by applying the remaining feed records to the backfilled metrics."""
    events, headers = [
        pq.read_table(get_table_path(season, name))
        for name in ("match_events", "match_headers")
    ]
    lines = run_reference_sql(season, "feed_objects")
    is_stored_event = (pc.field("kind") == "event") & pc.field("event_id").isin(
        events["event_id"]
    )
    is_stored_header = (pc.field("kind") == "header") & pc.field("header_match").isin(
        headers["match_id"]
    )
    remaining_lines = lines.filter(~is_stored_event & ~is_stored_header).select(
        ["line_no", "line_text"]
    )

    initial_ratings = {
        row["player_id"]: row["rating"]
        for row in run_reference_sql(season, "rating_current").to_pylist()
    }
    chemistry_by_pair = {
        (row["p1"], row["p2"]): row["chemistry"]
        for row in run_reference_sql(season, "chemistry_current").to_pylist()
    }
    match_ratings = (
        run_reference_sql(season, "stream_match_ratings", feed_lines=remaining_lines)
        .to_pandas()
        .sort_values("player_id")
    )
    current_ratings = dict(initial_ratings)
    for _, match in match_ratings.groupby("opened_line"):
        rating_deltas = [
            (row, (row.player_perf - current_ratings[row.player_id]) / 2)
            for row in match.itertuples()
        ]
        for (a, delta_a), (b, delta_b) in combinations(rating_deltas, 2):
            chemistry_delta = (
                np.sign(delta_a * delta_b)
                * abs(delta_a + delta_b)
                / 2
                * (1 if a.team_id == b.team_id else -1)
            )
            chemistry_by_pair[a.player_id, b.player_id] = (
                chemistry_by_pair.get((a.player_id, b.player_id), 0.5) + chemistry_delta
            )
        current_ratings |= {
            row.player_id: current_ratings[row.player_id] + delta
            for row, delta in rating_deltas
        }

    new_events = run_reference_sql(
        season, "ingest_feed_events", feed_lines=remaining_lines
    ).to_pylist()
    new_events = pa.Table.from_pylist(
        [row | {"tags": [{"id": tag} for tag in row["tag_ids"]]} for row in new_events],
        events.schema,
    )
    assert (
        len(match_ratings)
        and 0
        < len(new_events)
        < run_reference_sql(season, "ingest_feed_events").num_rows
    )
    rows = []
    for career in run_reference_sql(
        season, "career_totals", match_events=pa.concat_tables([events, new_events])
    ).to_pylist():
        player_id = career["player_id"]
        chemistry_scores = [
            value for pair, value in chemistry_by_pair.items() if player_id in pair
        ]
        match_count = sum(match_ratings["player_id"] == player_id)
        rows.append(
            {
                "player_id": player_id,
                "opening_rating": initial_ratings[player_id],
                "live_matches": match_count,
            }
            | {
                "rating": current_ratings[player_id],
                **{
                    name: career[name]
                    for name in ("goals", "fouls", "pass_acc", "duel_eff")
                },
            }
            | {
                "partners": len(chemistry_scores),
                "mean_chemistry": (
                    np.mean(chemistry_scores) if chemistry_scores else None
                ),
            }
        )
    return pa.Table.from_pylist(rows)


def _write_partially_stored_season(season: str, folder: Path) -> str:
    """Copy the season, dropping even match IDs from the event and header tables so they arrive only via the feed."""
    tables = {
        name: pq.read_table(get_table_path(season, name)).to_pylist()
        for name in SCHEMAS
    }
    filtered_tables = {
        name: [row for row in tables[name] if row["match_id"] % 2]
        for name in ("match_events", "match_headers")
    }
    return write_season(folder, **tables | filtered_tables)


def _assert_final_result(job, season: str, job_name: str) -> None:
    query_name = f"stream_{job_name.replace('-', '_')}"
    expected = (
        _compute_expected_after_backfill(season)
        if job_name == "from-backfill"
        else run_reference_sql(season, query_name)
    )
    assert_same_rows(job.complete().select(*expected.column_names), expected)


def _fail_after(job, method_name: str) -> None:
    """Run the job, injecting a failure immediately after the given method returns."""
    original_method = getattr(job, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise InterruptedError("made-up failure")

    setattr(job, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up()


def test_every_job_is_covered():
    assert STREAMED_TABLES_BY_JOB.keys() == JOBS.keys()


@pytest.mark.parametrize("name", ["match-momentum", "player-bursts", "feed-lag"])
def test_watermark_bounds_state_without_changing_results(
    spark, odd_season, new_folder, name
):
    season_writer = IncrementalSeasonWriter(
        odd_season, new_folder(), {"match_events": ["received_at"]}
    )
    job = JOBS[name](
        LiveInput(spark, season_writer.folder, horizon="1 hour"), str(new_folder())
    )
    for chunk_index in range(5):
        season_writer.deliver(chunk_index, of=5)
        job.catch_up()
    _assert_final_result(job, odd_season, name)
    state_row_count = spark.read.format("statestore").load(job.checkpoint).count()
    assert state_row_count < run_reference_sql(odd_season, "distinct_events").num_rows

    unbounded_job = JOBS[name](LiveInput(spark, odd_season), str(new_folder()))
    unbounded_job.catch_up()
    assert (
        state_row_count
        < spark.read.format("statestore").load(unbounded_job.checkpoint).count()
    )


def test_match_is_emitted_only_when_next_match_starts(spark, new_folder):
    feed_folder = new_folder()
    season = write_season(new_folder(), players=[{"row_no": 1, "player_id": 5}])
    job = ratings.MatchRatings(
        LiveInput(spark, season, feed_folder=str(feed_folder)), str(new_folder())
    )
    header_template = '{"wyId": %d, "teamsData": {"1": {"formation": {"lineup": [{"playerId": 5}]}}}}\n'
    foul_template = '{"id": %d, "matchId": %d, "eventId": 2, "playerId": 5}\n'

    def collect_results() -> list:
        return (
            job.result()
            .orderBy("opened_line")
            .select("match_id", "player_perf")
            .collect()
        )

    (feed_folder / "9.jsonl").write_text(
        foul_template % (1, 20) + header_template % 20 + header_template % 20
    )
    job.catch_up()
    assert collect_results() == []
    (feed_folder / "10.jsonl").write_text(
        foul_template % (2, 20)
        + header_template % 10
        + foul_template % (3, 20)
        + foul_template % (4, 10)
    )
    job.catch_up()
    assert collect_results() == [(20, -0.01)]
    for _ in range(2):
        job.complete()
        assert collect_results() == [(20, -0.01), (10, -0.005)]


def test_late_events_are_counted_as_missed_without_changing_results(spark, new_folder):
    arrival_minutes = [10, 179, 180, 500]
    events = [
        make_event(5, PASS, 1801, received_at=KICKOFF + timedelta(minutes=minute))
        for minute in arrival_minutes
    ]
    season = write_season(
        new_folder(),
        match_events=add_row_numbers(events, "event_id", "seq") * 2,
        match_headers=add_row_numbers(
            [make_header(1, {1: make_team([5])})], "header_no"
        ),
        players=[{"row_no": 1, "player_id": 5}],
    )
    season_writer = IncrementalSeasonWriter(
        season, new_folder(), STREAMED_TABLES_BY_JOB["finalised-matches"]
    )
    job = matches.FinalisedMatches(
        LiveInput(spark, season_writer.folder), str(new_folder())
    )
    season_writer.deliver(0, of=2)
    assert job.complete().isEmpty()
    season_writer.deliver(1, of=2)
    assert job.complete().select("n_events", "pass_acc").collect() == [(2, 1.0)]
    assert job.store.read(job.missed).collect() == [(1, 2)]


def _run_single_pass_batches(
    spark, new_folder, arrivals: list[tuple[int, int]], **input_options
) -> tuple:
    """Run FinalisedMatches with one pass event per micro-batch. Each arrival is (match ID, minute received)."""
    arrival_times = [
        (match_id, KICKOFF + timedelta(minutes=minute)) for match_id, minute in arrivals
    ]
    season = write_season(
        new_folder(),
        match_events=add_row_numbers(
            [
                make_event(5, PASS, match_id=match_id, received_at=received_at)
                for match_id, received_at in arrival_times
            ],
            "event_id",
            "seq",
        ),
        match_headers=add_row_numbers(
            [make_header(1, {1: make_team([5])})], "header_no"
        ),
        players=[{"row_no": 1, "player_id": 5}],
    )
    season_writer = IncrementalSeasonWriter(season, new_folder(), _ANY_EVENTS)
    job = matches.FinalisedMatches(
        LiveInput(spark, season_writer.folder, **input_options), str(new_folder())
    )
    for chunk_index in range(len(arrivals)):
        season_writer.deliver(chunk_index, of=len(arrivals))
        job.catch_up()
    return job, season_writer


def test_every_event_is_counted_missed_or_buffered_until_header_arrives(
    spark, new_folder
):
    job, season_writer = _run_single_pass_batches(
        spark, new_folder, [(1, 100), (1, 101), (1, 10), (2, 20), (1, 500)]
    )

    def get_event_counts() -> tuple:
        counts_by_match = dict(job.result().select("match_id", "n_events").collect())
        return (
            counts_by_match,
            dict(job.store.read(job.missed).collect()),
            job.waiting().count(),
        )

    assert get_event_counts() == ({1: 3}, {1: 1}, 1)
    late_header = pa.Table.from_pylist(
        [{"header_no": 2, **make_header(2, {})}], pa.schema(SCHEMAS["match_headers"])
    )
    season_writer.add("match_headers", "late", late_header)
    job.catch_up()
    assert get_event_counts() == ({1: 3, 2: 1}, {1: 1}, 0)
    assert job.store.read(job.open_counters).isEmpty()


def test_rows_dropped_by_watermark_are_counted(spark, new_folder):
    job, _ = _run_single_pass_batches(
        spark, new_folder, [(1, 100), (1, 101), (1, 10), (1, 500)], horizon="1 hour"
    )
    assert (job.result().first().n_events, job.store.progress[BEHIND_HORIZON]) == (2, 1)


def _make_match_lines(match_id: int, player_ids: range) -> str:
    """Build JSON lines for a match: a header, then one foul and one accurate pass per player."""
    lineup = [{"playerId": player_id} for player_id in player_ids]
    event_fields = [
        {"playerId": player_id, "eventId": code, "tags": [{"id": 1801}]}
        for player_id in player_ids
        for code in (FOUL, PASS)
    ]
    events = [
        {"id": 1000 * match_id + i, "matchId": match_id, **fields}
        for i, fields in enumerate(event_fields)
    ]
    header = {"wyId": match_id, "teamsData": {"1": {"formation": {"lineup": lineup}}}}
    return "".join(f"{json.dumps(record)}\n" for record in (header, *events))


def test_player_registered_mid_stream_retains_earlier_events(spark, new_folder):
    feed_folder = new_folder()
    season = write_season(new_folder(), players=[{"row_no": 1, "player_id": 5}])
    season_writer = IncrementalSeasonWriter(season, new_folder(), {})

    class LateRegistrationJob(ratings.PlayerProfiles):
        def apply_once(self, batch_df, batch_id):
            if batch_id == 1:
                new_player = pa.Table.from_pylist(
                    [{"row_no": 2, "player_id": 6}], pa.schema(SCHEMAS["players"])
                )
                season_writer.add("players", "newcomer", new_player)
            super().apply_once(batch_df, batch_id)

    job = LateRegistrationJob(
        LiveInput(spark, season_writer.folder, feed_folder=str(feed_folder)),
        str(new_folder()),
    )
    for match_id in (1, 2):
        (feed_folder / f"{match_id}.jsonl").write_text(
            _make_match_lines(match_id, range(5, 7))
        )
        job.catch_up()
    assert dict(job.result().select("player_id", "fouls").collect()) == {5: 2, 6: 2}


def test_streaming_job_reuses_existing_backfill_and_blocks_rebuild(
    spark, worked_season, new_folder
):
    job = JOBS["from-backfill"](LiveInput(spark, worked_season), str(new_folder()))
    rebuild_season(job.store, Season(spark, worked_season))
    backfilled_parts = job.store.part_folders(RATING_HISTORY)
    job.complete()
    assert job.store.part_folders(RATING_HISTORY) == backfilled_parts
    with pytest.raises(ValueError, match="live job"):
        rebuild_season(job.store, Season(spark, worked_season))


def test_rows_scanned_by_small_batch_scale_sublinearly_with_store_size(
    spark, new_folder
):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES, "20000")
    season = write_season(
        new_folder(), players=add_row_numbers([{}] * 60_000, "row_no", "player_id")
    )

    def count_scanned_rows(n_matches: int) -> int:
        feed_folder = new_folder()
        job = JOBS["season"](
            LiveInput(session, season, feed_folder=str(feed_folder)), str(new_folder())
        )
        (feed_folder / "1.jsonl").write_text(
            "".join(
                _make_match_lines(i, range(4 * i, 4 * i + 4)) for i in range(n_matches)
            )
        )
        job.catch_up()
        existing_files = set(Path(job.store.folder).rglob("*.parquet"))
        scanned_folders = set()
        original_apply = job.apply

        def apply_with_scan_tracking(batch_df, txn):
            original_scan = txn._scan
            txn._scan = lambda schema, folders: scanned_folders.update(
                folders
            ) or original_scan(schema, folders)
            original_apply(batch_df, txn)

        job.apply = apply_with_scan_tracking
        (feed_folder / "2.jsonl").write_text(_make_match_lines(n_matches, range(1, 2)))
        job.catch_up()
        scanned_files = existing_files & {
            file
            for folder in scanned_folders
            for file in Path(folder).rglob("*.parquet")
        }
        return sum(pq.read_metadata(file).num_rows for file in scanned_files)

    assert count_scanned_rows(15_000) < 2.5 * count_scanned_rows(1_500)


def test_graceful_shutdown_completes_in_flight_batch(spark, new_folder):
    fouls = add_row_numbers([make_event(5, FOUL)] * 4, "event_id", "seq")
    season = write_season(
        new_folder(), match_events=fouls, players=[{"row_no": 1, "player_id": 5}]
    )
    stop_event = threading.Event()

    class MidBatchShutdownJob(players.FoulAlerts):
        def apply(self, batch_df, txn):
            stop_event.set()
            super().apply(batch_df, txn)

    job = MidBatchShutdownJob(LiveInput(spark, season), str(new_folder()))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run_until, stop_event, "1 second")
        try:
            future.result(timeout=300)
        finally:
            stop_event.set()
    assert job.result().select("event_id", "alert").collect() == [(3, "third_foul")]


@pytest.mark.parametrize("lists_each_id", [False, True])
def test_backfilled_id_ranges_deduplicate_without_dropping_adjacent_ids(
    spark, new_folder, lists_each_id
):
    stored_ids = [*range(-128, 128, 3), 2**63 - 1]
    streamed_ids = [*range(-200, 200), 2**63 - 2, 2**63 - 1]
    feed_rows = [
        {
            "line_text": json.dumps(
                {"id": event_id, "matchId": 2, "playerId": 1, "eventId": FOUL}
            )
        }
        for event_id in streamed_ids
    ]
    season = write_season(
        new_folder(),
        players=add_row_numbers([{"player_id": 1}], "row_no"),
        match_events=add_row_numbers(
            [make_event(1, FOUL) | {"event_id": event_id} for event_id in stored_ids],
            "seq",
        ),
        feed_lines=add_row_numbers(feed_rows, "line_no"),
    )
    job = JOBS["from-backfill"](LiveInput(spark, season), str(new_folder()))
    if lists_each_id:
        job.prepare()
        with job.store.transaction() as txn:
            del txn.state["tables"][BACKFILLED_EVENT_RANGES.name]
            txn.add(
                Table("backfilled_events", "event_id bigint"),
                Season(spark, season).events,
            )
    assert [row.fouls for row in job.complete().collect()] == [len(streamed_ids)]
    assert job.store.read(BACKFILLED_EVENT_RANGES).count() == 5
