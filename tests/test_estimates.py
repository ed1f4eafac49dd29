"""Check that approximate aggregates match exact results within their error bounds."""

from math import ceil, floor

import pandas as pd
import pytest

from pitchside.plans import reports
from tests.comparing import run_reference_sql_as_pandas, collect_as_pandas

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.parametrize("which", ["large", "odd"]),
]


def _join_player_roles(df: pd.DataFrame, season_dir: str) -> pd.DataFrame:
    return df.merge(
        run_reference_sql_as_pandas(season_dir, "players_filled")[
            ["player_id", "player_role"]
        ].fillna("none")
    )


def test_active_players(seasons, which):
    spark, season_dir = seasons[which]
    events_df = run_reference_sql_as_pandas(season_dir, "distinct_events").dropna(
        subset="player_id"
    )
    weeks = events_df["ts"].dt.tz_localize(None).dt.to_period("W").dt.start_time.dt.date
    actual_df = collect_as_pandas(
        reports.approx_active_players(spark, season_dir)
    ).set_index(["event_code", "week_start"])
    groups = events_df.groupby(["event_code", weeks])["player_id"]
    cumulative_ids = {}
    assert len(actual_df) == len(groups)
    for (event_code, week), player_ids in groups:
        row = actual_df.loc[event_code, week]
        cumulative_ids[event_code] = cumulative_ids.get(event_code, set()) | set(
            player_ids
        )
        assert row["n_events"] == len(player_ids)
        assert row["active_players"] == pytest.approx(
            player_ids.nunique(), rel=0.05, abs=2
        )
        assert row["players_to_date"] == pytest.approx(
            len(cumulative_ids[event_code]), rel=0.05, abs=2
        )


def test_performance_quantiles(seasons, which):
    spark, season_dir = seasons[which]
    performance_df = _join_player_roles(
        run_reference_sql_as_pandas(season_dir, "match_performance"), season_dir
    )
    months = (
        performance_df["kickoff"]
        .dt.tz_localize(None)
        .dt.to_period("M")
        .dt.start_time.dt.date
    )
    actual_df = collect_as_pandas(
        reports.approx_performance_quantiles(spark, season_dir).fillna("none")
    )
    groups = performance_df.groupby([months, "player_role"])["player_perf"]
    assert len(actual_df) == len(groups)
    for row in actual_df.to_dict("records"):
        values = sorted(groups.get_group((row["month_start"], row["player_role"])))
        assert row["n_rows"] == len(values)
        for percentile in (10, 50, 90, 99):
            min_rank = max(1, floor((percentile - 1) / 100 * len(values)))
            max_rank = min(len(values), ceil((percentile + 1) / 100 * len(values) + 1))
            assert (
                values[min_rank - 1] - 1e-9
                <= row[f"p{percentile}"]
                <= values[max_rank - 1] + 1e-9
            )


def test_rating_percentiles(seasons, which):
    spark, season_dir = seasons[which]
    ratings_df = _join_player_roles(
        run_reference_sql_as_pandas(season_dir, "rating_current").query(
            "n_matches > 0"
        ),
        season_dir,
    ).sort_values("player_id")
    actual_df = collect_as_pandas(
        reports.approx_rating_percentiles(spark, season_dir)
    ).sort_values("player_id")
    assert list(actual_df["player_id"]) == list(ratings_df["player_id"])
    rounded_ratings = ratings_df["rating"].round(9)
    for share_column, group in (
        ("overall_share", rounded_ratings),
        ("role_share", rounded_ratings.groupby(ratings_df["player_role"])),
    ):
        assert list(actual_df[share_column]) == pytest.approx(
            list(group.rank(method="max", pct=True)), abs=0.005
        )
    assert actual_df.sort_values("rating")["overall_share"].is_monotonic_increasing
