"""End-to-end CLI tests, from source files to stored tables. All players and matches are synthetic."""

import json

import pytest

from pitchside.cli import main
from pitchside.plans import QUERIES
from pitchside.sources.store import Store
from pitchside.streaming import JOBS
from tests.comparing import assert_same_rows, run_reference_sql


def _run_cli(*args) -> None:
    main([str(arg) for arg in args])


def test_list_describes_every_query_and_job(capsys):
    _run_cli("list")
    entries = {tuple(line.split()[:2]) for line in capsys.readouterr().out.splitlines()}
    assert entries >= {("query", name) for name in QUERIES} | {
        ("live", name) for name in JOBS
    }


def test_streams_chemistry_from_player_csv_and_json_archive(spark, tmp_path):
    season_dir, feeds_dir, store_dir, archive_dir = (
        tmp_path / name for name in ("season", "feeds", "store", "archives/7")
    )
    (tmp_path / "players.csv").write_text(
        "name,,,,,,,,Id\nAda,,,,,,,,1\nBo,,,,,,,,2\nCy,,,,,,,,3\n"
    )
    archive_dir.mkdir(parents=True)
    lineups = {"10": [{"playerId": 1}, {"playerId": 2}], "20": [{"playerId": 3}]}
    teams = {
        team_id: {"formation": {"lineup": lineup}}
        for team_id, lineup in lineups.items()
    }
    (archive_dir / "headers.json").write_text(
        json.dumps([{"wyId": 5, "teamsData": teams}], indent=2)
    )
    (archive_dir / "events.json").write_text(
        json.dumps([{"id": 1, "matchId": 5, "eventId": 102, "playerId": 1}])
    )

    _run_cli("import", "players", tmp_path / "players.csv", "--season", season_dir)
    _run_cli("import", "feed_archives", archive_dir.parent, "--season", season_dir)
    _run_cli("feeds", "--season", season_dir, "--output", feeds_dir)
    _run_cli(
        "live",
        "chemistry",
        "--season",
        season_dir,
        "--store",
        store_dir,
        "--feed-folder",
        feeds_dir / "feeds",
        "--run",
        "to-end",
    )
    _run_cli(
        "show",
        "chemistry",
        "--store",
        store_dir,
        "--output",
        tmp_path / "exported",
        "--format",
        "json",
    )

    # The own goal lowers a rating by 0.275; a match without events lowers it by 0.25.
    actual = {
        (row.p1, row.p2): row.chemistry
        for row in spark.read.json(str(tmp_path / "exported")).collect()
    }
    assert actual == pytest.approx({(1, 2): 0.7625, (1, 3): 0.2375, (2, 3): 0.25})


def test_query_writes_result_to_new_directory(spark, odd_season, tmp_path):
    _run_cli(
        "query", "load_teams", "--season", odd_season, "--output", tmp_path / "teams"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "teams")),
        run_reference_sql(odd_season, "load_teams"),
    )


def test_load_jobs_share_a_store(spark, odd_season, tmp_path, capsys):
    _run_cli("load", "teams", "--season", odd_season, "--store", tmp_path)
    _run_cli("load", "rate", "--season", odd_season, "--store", tmp_path)
    _run_cli(
        "monthly",
        "careers",
        "--season",
        odd_season,
        "--store",
        tmp_path,
        "--until",
        "2024-01-09",
    )
    assert Store(spark, str(tmp_path)).tables().keys() >= {
        "teams",
        "rating_history",
        "careers",
    }
    _run_cli("show", "--store", tmp_path)
    assert "['2023-12-01']" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no table"):
        _run_cli("show", "nothing", "--store", tmp_path)
