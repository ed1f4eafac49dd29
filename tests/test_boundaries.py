"""Boundary tests for reports and requests, using small synthetic seasons and hand-calculated expected values.

A shot on target adds 1.05 / 4 = 0.2625 to the performance of a player who is not substituted.
"""

from datetime import date, timedelta

import pytest
from pytest import approx

from pitchside.functions.events import FOUL, FREE_KICK, OWN_GOAL, PASS, SHOT
from pitchside.plans import quality, ratings, reports, requests
from tests.seasons import (
    KICKOFF,
    make_event,
    make_header,
    add_row_numbers,
    make_team,
    write_season,
)

pytestmark = pytest.mark.side_by_side

_SHOT_PERFORMANCE = 0.2625
_ONE_MICROSECOND = timedelta(microseconds=1)
_UNREGISTERED_PLAYER_ID = 99


def _write_test_season(
    new_folder, headers: list[dict], events: list[dict], **request_tables: list[dict]
) -> str:
    """Write a season with players 1 to 9 registered and every event duplicated."""
    return write_season(
        new_folder(),
        match_headers=add_row_numbers(headers, "header_no"),
        match_events=add_row_numbers(events, "event_id", "seq") * 2,
        players=add_row_numbers([{}] * 9, "row_no", "player_id"),
        **{
            name: add_row_numbers(rows, "request_id")
            for name, rows in request_tables.items()
        },
    )


def _make_shots(player_id: int, *shots_per_match: int) -> list[dict]:
    return [
        make_event(player_id, SHOT, 1801, match_id=match_id)
        for match_id, shots in enumerate(shots_per_match, 1)
        for _ in range(shots)
    ]


def _assert_rows(actual_df, *expected: tuple) -> None:
    assert actual_df.orderBy(*actual_df.columns).collect() == [
        approx(row) for row in expected
    ]


def test_form_windows_cover_five_matches_and_exactly_720_hours(spark, new_folder):
    month_later = KICKOFF + timedelta(hours=720)
    kickoffs = [
        KICKOFF,
        month_later,
        month_later,
        month_later + _ONE_MICROSECOND,
        month_later + timedelta(days=99),
        month_later + timedelta(days=100),
    ]
    headers = [
        make_header(match_id, {1: make_team([1])}, kickoff)
        for match_id, kickoff in enumerate(kickoffs, 1)
    ]
    # Rating history: 0.5, 0.775, 0.9125, 0.45625, 0.490625, 0.5078125, 0.38515625.
    _assert_rows(
        reports.player_form(
            spark,
            _write_test_season(new_folder, headers, _make_shots(1, 4, 4, 0, 2, 2, 1)),
        ),
        (1, 1, 4 * _SHOT_PERFORMANCE, 1, 4 * _SHOT_PERFORMANCE, 1),
        (2, 1, 4 * _SHOT_PERFORMANCE, 2, 4 * _SHOT_PERFORMANCE, 2),
        (3, 1, 8 / 3 * _SHOT_PERFORMANCE, 3, 8 / 3 * _SHOT_PERFORMANCE, 0),
        (4, 1, 10 / 4 * _SHOT_PERFORMANCE, 3, 2 * _SHOT_PERFORMANCE, 1),
        (5, 1, 12 / 5 * _SHOT_PERFORMANCE, 1, 2 * _SHOT_PERFORMANCE, 2),
        (6, 1, 9 / 5 * _SHOT_PERFORMANCE, 2, 1.5 * _SHOT_PERFORMANCE, 0),
    )


def test_minutes_played_are_capped_at_90(spark, new_folder):
    team = make_team(
        [1, 2, 3], (4, 1, 30), (5, 4, 75), (6, 2, 95), (7, 3, None), (None, 8, 50)
    )
    events = [
        make_event(1, SHOT, 1801, 101),
        make_event(4, PASS, 1801, 302),
        make_event(5, FOUL),
        make_event(6, FOUL),
        make_event(7, FOUL),
    ]
    _assert_rows(
        reports.per90_rates(
            spark, _write_test_season(new_folder, [make_header(1, {1: team})], events)
        ),
        (1, 1, 30, 3, 3, 0, 0),
        (2, 1, 90, 0, 0, 0, 0),
        (3, 1, 90, 0, 0, 0, 0),
        (4, 1, 45, 0, 0, 2, 0),
        (5, 1, 15, 0, 0, 0, 6),
        (6, 1, 0, None, None, None, None),
    )


def test_15_minute_substitution_windows_include_start_and_exclude_end(
    spark, new_folder
):
    def at_minute(minute: int):
        return KICKOFF + timedelta(minutes=minute)

    team = make_team(
        [1, 2, _UNREGISTERED_PLAYER_ID],
        (3, 2, 30),
        (4, 1, None),
        (5, 3, 40),
        (6, 5, 80),
    )
    events = [
        make_event(1, PASS, 1801, ts=at_minute(15) - _ONE_MICROSECOND),
        make_event(1, PASS, 1801, ts=at_minute(15)),
        make_event(2, PASS, 1802, ts=at_minute(30) - _ONE_MICROSECOND),
        make_event(3, SHOT, ts=at_minute(30)),
        make_event(1, PASS, 1801, 302, ts=at_minute(45)),
        *[
            make_event(excluded_id, SHOT, ts=at_minute(31))
            for excluded_id in (7, 8, _UNREGISTERED_PLAYER_ID)
        ],
    ]
    _assert_rows(
        reports.substitution_impact(
            spark,
            _write_test_season(
                new_folder, [make_header(1, {1: team, 2: make_team([7])})], events
            ),
        ),
        (1, 1, 1, 30, 2, 1, 0, 1, 0.5, 0),
        (1, 1, 3, 40, 2, 1, 1, 0, 0, 1),
        (1, 1, 4, 80, 0, 0, 0, 0, 0, 0),
    )


def test_lineup_points_cover_336_hours_from_request_time(spark, new_folder):
    scoring_window = timedelta(hours=336)
    monday = KICKOFF.replace(day=4, hour=0)
    headers = [
        make_header(1, {1: make_team([1, 2])}),
        make_header(2, {1: make_team([1])}, KICKOFF + scoring_window),
    ]
    lineups = [
        (KICKOFF, [1, 1, None]),
        (KICKOFF, [2, 1]),
        (KICKOFF + _ONE_MICROSECOND, [1]),
        (monday - _ONE_MICROSECOND, None),
        (monday, []),
    ]
    request_rows = [
        {"asked_at": asked_at, "player_ids": ids} for asked_at, ids in lineups
    ]
    week = date(2023, 11, 27)
    next_week = date(2023, 12, 4)
    _assert_rows(
        requests.lineup_points(
            spark,
            _write_test_season(
                new_folder, headers, _make_shots(1, 1, 2), lineup_requests=request_rows
            ),
        ),
        (1, week, 1, _SHOT_PERFORMANCE, 2),
        (2, week, 2, _SHOT_PERFORMANCE, 2),
        (3, week, 1, 2 * _SHOT_PERFORMANCE, 1),
        (4, week, 0, 0, 4),
        (5, next_week, 0, 0, 1),
    )


def test_as_of_lookup_uses_only_matches_with_kickoff_strictly_before_request(
    spark, new_folder
):
    week_later = KICKOFF + timedelta(days=7)
    headers = [
        make_header(2, {1: make_team([1, 2])}),
        make_header(1, {1: make_team([1]), 2: make_team([2])}, week_later),
    ]
    pairs = [
        (KICKOFF, 1, 2),
        (week_later, 2, 1),
        (week_later + _ONE_MICROSECOND, 1, 2),
        (week_later, 1, 3),
        (week_later, 1, 1),
        (week_later, None, 1),
    ]
    request_rows = [
        {"asked_at": asked_at, "player_a": a, "player_b": b} for asked_at, a, b in pairs
    ]
    # Without events, both ratings fall by 0.25 as teammates and then by 0.125 as opponents.
    _assert_rows(
        requests.pair_lookup_as_of(
            spark,
            _write_test_season(new_folder, headers, [], pair_requests=request_rows),
        ),
        (1, 0.5, 0.5, 0, 0.5),
        (2, 0.25, 0.25, 1, 0.75),
        (3, 0.125, 0.125, 2, 0.625),
        (4, 0.25, 0.5, 0, 0.5),
        (5, 0.25, 0.25, None, None),
        (6, None, 0.25, None, None),
    )


def test_prematch_strength_includes_simultaneous_match_with_lower_id(spark, new_folder):
    first = make_header(
        1,
        {1: make_team([1, _UNREGISTERED_PLAYER_ID], (2, None, 10)), 2: make_team([3])},
    )
    second = make_header(2, {1: make_team([1, 2, 4], (5, 1, 10)), 2: make_team([3, 6])})
    third = make_header(3, {1: make_team([2, 3])})
    # Players 2 and 3 were opponents twice, and both ratings fell by 0.25 and then by 0.125.
    _assert_rows(
        ratings.prematch_strength(
            spark,
            _write_test_season(
                new_folder, [third, second, first], _make_shots(2, 0, 0, 5)
            ),
        ),
        (1, 1, 1, 0.5, None),
        (1, 2, 1, 0.5, None),
        (2, 1, 3, 1 / 3, (0.75 + 0.5 + 0.5) / 3),
        (2, 2, 2, 0.375, 0.5),
        (3, 1, 2, 0.125, 0.125),
    )


def test_header_revisions_compare_only_first_and_last_headers(spark, new_folder):
    headers = [
        make_header(1, {1: make_team([1, 2, 3, 4], (5, 4, 60))}),
        make_header(1, {1: make_team([9])}),
        make_header(1, {1: make_team([1, 4, 6], (5, 4, None)), 2: make_team([3])}),
        make_header(2, {1: make_team([1], score=0)}),
        make_header(2, {1: make_team([1], score=5)}, KICKOFF + timedelta(days=1)),
    ]
    _assert_rows(
        quality.header_revisions(spark, _write_test_season(new_folder, headers, [])),
        (1, 2, "removed", 1, None, True, None, None, None),
        (1, 3, "changed", 1, 2, True, True, None, None),
        (1, 4, "changed", 1, 1, True, True, 60, None),
        (1, 5, "changed", 1, 1, False, False, 60, None),
        (1, 6, "added", None, 1, None, True, None, None),
    )


def test_score_reconciliation_counts_participants_with_or_without_profile(
    spark, new_folder
):
    teams = {
        1: make_team([1, _UNREGISTERED_PLAYER_ID], score=4),
        2: make_team([2], score=None),
        3: make_team([3], score=0),
    }
    events = [
        make_event(1, SHOT, 1801, 101, 101),
        make_event(_UNREGISTERED_PLAYER_ID, FREE_KICK, 101, sub_event_code=35),
        make_event(2, OWN_GOAL),
        *[
            make_event(1, SHOT, 101),
            make_event(1, FREE_KICK, 1801, 101),
            make_event(9, SHOT, 1801, 101),
            make_event(9, OWN_GOAL),
        ],
    ]
    _assert_rows(
        quality.reconcile_scores(
            spark,
            _write_test_season(
                new_folder,
                [make_header(1, teams), make_header(1, {1: make_team([9])})],
                events,
            ),
        ),
        (1, 1, 4, 2, 1, 1),
        (1, 2, None, 0, 0, None),
        (1, 3, 0, 0, 1, -1),
    )
