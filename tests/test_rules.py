"""Test the counting and scoring rules against hand-calculated values."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from pitchside.functions.metrics import chemistry_term, rating_delta
from pitchside.plans import matches, metrics, ratings, requests
from tests.worked_season import (
    DUELLIST,
    EVER_PRESENT,
    KICKER,
    ON_AND_OFF,
    PASSER,
    REPLACED,
    RESTED,
    STRANGER,
    STRIKER,
)

pytestmark = pytest.mark.side_by_side


def _collect_player_rows(df, player_id: int, *columns: str) -> list[tuple]:
    return sorted(
        map(
            tuple, df.filter(F.col("player_id") == player_id).select(*columns).collect()
        )
    )


def test_key_passes_count_double_and_exclude_passes_tagged_inaccurate(
    spark, worked_season
):
    actual = _collect_player_rows(
        metrics.pass_accuracy(spark, worked_season),
        PASSER,
        "np",
        "kp",
        "anp",
        "akp",
        "pass_acc",
    )
    assert actual == [(2, 2, 1, 1, approx(3 / 7))]


def test_duel_efficiency_uses_worst_outcome_and_skips_duels_without_outcome(
    spark, worked_season
):
    duels_df = metrics.duel_efficiency(spark, worked_season)
    assert _collect_player_rows(
        duels_df, DUELLIST, "dwc", "dnc", "dlc", "total_duels", "duel_eff"
    ) == [(1, 1, 1, 3, 0.5)]


def test_effective_penalty_counts_twice(spark, worked_season):
    kicks_df = metrics.free_kick_efficiency(spark, worked_season)
    assert _collect_player_rows(
        kicks_df, KICKER, "eff_k", "penalty", "pen_goals", "fkick_eff"
    ) == [(2, 2, 1, approx(4 / 3))]
    assert _collect_player_rows(
        kicks_df, DUELLIST, "penalty", "total_kicks", "fkick_eff"
    ) == [(0, 0, 0.0)]


def test_goal_counts_only_when_shot_is_on_target(spark, worked_season):
    shots_df = metrics.shot_efficiency(spark, worked_season)
    assert _collect_player_rows(
        shots_df, STRIKER, "total_shots", "shots_on_target", "sot_goal", "shots_eff"
    ) == [(4, 1, 1, 0.375)]


def test_contribution_is_scaled_by_last_substitution(spark, worked_season):
    performances = (
        ratings.match_performance(spark, worked_season).filter("match_id = 1").collect()
    )
    by_player = {
        row.player_id: (row.factor, row.contrib, row.player_perf)
        for row in performances
    }
    assert set(by_player) == {
        PASSER,
        DUELLIST,
        KICKER,
        EVER_PRESENT,
        REPLACED,
        ON_AND_OFF,
    }
    assert by_player[EVER_PRESENT] == approx((1.05, 0.5775, 0.5175))
    assert by_player[REPLACED] == approx((0.5, 0.275, 0.215))
    assert by_player[ON_AND_OFF] == approx((80 / 90, 0, 0))


def test_rating_averages_previous_rating_and_performance_in_kickoff_order(
    spark, worked_season
):
    history_df = ratings.rating_history(spark, worked_season)
    first, second = _collect_player_rows(
        history_df, EVER_PRESENT, "match_no", "match_id", "rating", "delta"
    )
    assert first == approx((1, 1, 0.50875, -0.00875))
    assert second == approx((2, 0, 0.254375, 0.254375))


def test_player_without_matches_keeps_initial_rating(spark, worked_season):
    ratings_df = ratings.rating_current(spark, worked_season)
    assert _collect_player_rows(
        ratings_df, RESTED, "n_matches", "team_id", "rating"
    ) == [(0, None, 0.5)]


@pytest.mark.parametrize(
    ("first", "second", "together"),
    [(0.1, 0.3, 0.2), (0.1, -0.3, -0.1), (0.0, 0.3, 0.0)],
)
def test_chemistry_term_has_opposite_sign_for_teammates_and_opponents(
    spark, first, second, together
):
    terms = [
        chemistry_term(F.lit(first), F.lit(second), F.lit(same_team))
        for same_team in (True, False)
    ]
    assert tuple(spark.range(1).select(*terms).first()) == approx((together, -together))


def test_rating_delta_ignores_floating_point_error(spark):
    assert (
        spark.range(1).select(rating_delta(F.lit(0.1 + 0.2), F.lit(0.3))).first()[0]
        == 0
    )


def test_pairs_without_shared_matches_default_to_initial_chemistry(
    spark, worked_season
):
    passer_rating_drop = (0.5 - 1.05 * (3 / 7) / 4) / 2
    ever_present_rating_gain = 0.00875
    actual = (
        requests.pair_lookup(spark, worked_season)
        .orderBy("request_id")
        .select("status", "chemistry")
        .collect()
    )
    expected_met_row = (
        "met",
        approx(0.5 - (passer_rating_drop - ever_present_rating_gain) / 2),
    )
    assert actual == [expected_met_row, ("never_met", 0.5), *[("invalid", None)] * 3]


def test_career_totals_accumulate_from_first_record(spark, worked_season):
    careers_df = metrics.career_totals(spark, worked_season)
    assert _collect_player_rows(
        careers_df, PASSER, "goals", "num_normal_pass", "pass_acc", "duel_eff"
    ) == [(0, 6, 0.5, 0.25)]
    assert (
        _collect_player_rows(careers_df, KICKER, "goals")
        == _collect_player_rows(careers_df, STRIKER, "goals")
        == [(11,)]
    )


def test_running_pass_accuracy_starts_from_initial_counts(spark, worked_season):
    actual = _collect_player_rows(
        metrics.running_pass_accuracy(spark, worked_season),
        PASSER,
        "event_id",
        "pass_acc",
    )
    assert [accuracy for _, accuracy in actual] == approx(
        [3 / 4, 5 / 6, 5 / 7, 5 / 8, 5 / 10, 5 / 10]
    )


def test_fills_numeric_nulls_with_zero_and_preserves_string_nulls(spark, worked_season):
    profiles_df = matches.players_filled(spark, worked_season)
    assert _collect_player_rows(
        profiles_df, PASSER, "player_name", "height", "goals"
    ) == [(None, 0, 0)]


def test_unknown_player_events_are_reported_with_reason(spark, worked_season):
    unmatched_df = (
        matches.unknown_player_events(spark, worked_season)
        .orderBy("event_id")
        .select("player_id", "reason")
    )
    assert unmatched_df.collect() == [(STRANGER, "no_profile"), (None, "no_player")]
