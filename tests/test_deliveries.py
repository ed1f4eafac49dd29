"""Test importing and backfilling a season from source files. All players, matches and data errors are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pytest import approx

from pitchside.cli import main
from pitchside.jobs import deliveries
from pitchside.plans import loads
from pitchside.season import Season
from pitchside.sources.schemas import LINES_SCHEMA
from pitchside.sources.store import Store
from tests.comparing import (
    assert_same_rows,
    assert_shared_columns_equal,
    run_reference_sql,
    frame,
)

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_KICKOFF = datetime(2023, 8, 9, 20, tzinfo=UTC)


@pytest.mark.side_by_side
def test_import_feed_stores_events_and_headers(spark, new_folder):
    substitutions = [{"playerIn": 3, "playerOut": 1, "minute": 2**31}]
    formation = {
        "lineup": [{"playerId": 2}, {"playerId": 1}],
        "bench": [{"playerId": 3}],
        "substitutions": substitutions,
    }
    teams = {
        "7": {"side": "home", "score": 2**31, "formation": formation},
        "x": {"side": "away", "score": 1},
    }
    records = [
        {
            "id": 1,
            "eventId": 8,
            "matchId": 5,
            "subEventId": 2**31,
            "tags": [{"id": 1801}, {"id": 2**31}, {}],
        },
        {"wyId": 5, "kickoff": "2023-08-09T20:00:00.000Z", "teamsData": teams},
        {"wyId": 5, "teamsData": {}},
        {"id": 1, "eventId": 2, "matchId": 9},
        {"id": 2, "eventId": 2**31, "matchId": 5},
        {"id": 2, "eventId": 8, "matchId": 5},
        {"id": 3, "eventId": 8, "matchId": 6, "ts": "soon"},
        {"wyId": 7, "kickoff": 5, "teamsData": {}},
        [],
    ]
    store = Store(spark, str(new_folder()))
    lines_df = frame(spark, list(enumerate(map(json.dumps, records))), LINES_SCHEMA)
    for _ in range(2):
        deliveries.import_feed(store, lines_df)
    season = Season(spark, store.folder)
    summary = deliveries.build_import_summary(season).orderBy("match_id").toArrow()
    assert [tuple(row.values()) for row in summary.to_pylist()] == [
        (5, _KICKOFF, 1, 2, 2, 3, 1, _KICKOFF),
        (6, None, 1, 0, 0, 0, 0, _UNIX_EPOCH),
        (7, _UNIX_EPOCH, 0, 0, 1, 0, 0, None),
    ]
    assert season.events.filter("event_id = 1").first()[:7] == (
        1,
        0,
        5,
        None,
        8,
        None,
        [(1801,), (None,)],
    )
    expected_teams = {
        "7": ("home", None, ([(2,), (1,)], [(3,)], [(3, 1, None)])),
        "x": ("away", 1, None),
    }
    assert season.headers.filter("header_no = 1").first().teams_data == expected_teams
    expected_rejects = [
        (4, json.dumps(records[4]), "oversized_event_code"),
        (8, "[]", "malformed"),
    ]
    assert (
        sorted(store.read(deliveries.REJECTED_FEED_LINES).collect()) == expected_rejects
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_backfill_from_files_matches_individual_steps(seasons, new_folder, which):
    spark, season_dir = seasons[which]
    source_dfs = [
        Season(spark, season_dir).table(name)
        for name in ("player_csv", "team_csv", "feed_archives")
    ]
    store = Store(spark, str(new_folder()))
    # Without the archived events, the run fails after writing the player and team tables.
    with pytest.raises(AnalysisException):
        deliveries.backfill_deliveries(
            store, *source_dfs[:2], source_dfs[2].drop("events_json")
        )
    deliveries.backfill_deliveries(store, *source_dfs)

    backfilled_season = Season(spark, store.folder)
    feed = run_reference_sql(season_dir, "archive_lines").sort_by(
        [("archive_id", "ascending"), ("line_pos", "ascending")]
    )
    feed = feed.select(["line_text"]).add_column(
        0, "line_no", [range(1, feed.num_rows + 1)]
    )
    events_df = backfilled_season.events.selectExpr(
        "event_id", "seq AS line_no", "match_id", "player_id", "tags.id AS tag_ids"
    )
    assert_shared_columns_equal(
        events_df, run_reference_sql(season_dir, "ingest_feed_events", feed_lines=feed)
    )
    assert_shared_columns_equal(
        backfilled_season.players, run_reference_sql(season_dir, "load_player_profiles")
    )
    assert_shared_columns_equal(
        backfilled_season.teams, run_reference_sql(season_dir, "load_teams")
    )

    tables = {
        name: backfilled_season.table(name).toArrow()
        for name in ("match_events", "match_headers", "players")
    }
    summary_df = deliveries.build_delivery_summary(store)
    assert_shared_columns_equal(
        summary_df, run_reference_sql(season_dir, "season_backfill", **tables)
    )
    assert_shared_columns_equal(
        summary_df, run_reference_sql(season_dir, "rating_current", **tables)
    )


def test_cli_backfill_from_files_matches_hand_calculated_results(spark, tmp_path):
    lineups = {"10": [{"playerId": 1}, {"playerId": 2}], "20": [{"playerId": 3}]}
    header = {
        "wyId": 5,
        "teamsData": {
            team_id: {"formation": {"lineup": lineup}}
            for team_id, lineup in lineups.items()
        },
    }
    goal = {
        "id": 1,
        "matchId": 5,
        "eventId": 10,
        "playerId": 1,
        "tags": [{"id": 1801}, {"id": 101}],
    }
    events = [
        goal,
        goal,
        {"id": 2, "matchId": 5, "eventId": 8, "playerId": 1, "tags": [{"id": 1801}]},
        "stray",
    ]
    files = {
        "players.csv": "name,,,,,,,,Id\nAda,,,,,,,,1,4\nBo,,,,,,,,2\nCy,,,,,,,,3\nDi,,,,,,,,4\nno id\n",
        "teams.csv": "name,Id\nRovers,10\n",
        "cup_events.json": json.dumps(events, indent=1),
        "cup_headers.json": json.dumps([header]),
        "feed.jsonl": "\n".join(map(json.dumps, [header, *events])),
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    players_path, teams_path, *json_paths, feed_path, season_dir = [
        str(tmp_path / name) for name in (*files, "season")
    ]
    main(
        [
            "backfill-files",
            "--players",
            players_path,
            "--teams",
            teams_path,
            "--json",
            *json_paths,
            "--season",
            season_dir,
        ]
    )

    # Ada's pass gives a performance of 1.05 / 4, so Ada's rating falls by 0.11875. Players without events lose 0.25.
    store = Store(spark, season_dir)
    assert sorted(deliveries.build_delivery_summary(store).collect()) == [
        approx((1, "Ada", 10, "Rovers", 1, 4, 1, 0, 1, 0.2625, 0.38125, 2, 0.5)),
        approx(
            (2, "Bo", 10, "Rovers", 0, 0, 0, 0, 1, 0, 0.25, 2, (0.684375 + 0.25) / 2)
        ),
        approx((3, "Cy", 20, None, 0, 0, 0, 0, 1, 0, 0.25, 2, (0.315625 + 0.25) / 2)),
        (4, "Di", None, None, 0, 0, 0, 0, 0, None, 0.5, 0, None),
    ]
    assert store.read(deliveries.SKIPPED_ELEMENTS).collect() == [
        (1, "events", 4, '"stray"', "no_integer_match_id")
    ]

    archive_result = loads.season_backfill(spark, season_dir).toArrow()
    main(["import-feed", feed_path, "--season", season_dir])
    assert_same_rows(loads.season_backfill(spark, season_dir), archive_result)
