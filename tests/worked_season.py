"""A synthetic season small enough to calculate expected results by hand."""

from datetime import timedelta
from pathlib import Path

from pitchside.functions.events import DUEL, FOUL, FREE_KICK, OWN_GOAL, PASS, SHOT
from tests.seasons import (
    KICKOFF,
    make_event,
    make_header,
    add_row_numbers,
    make_team,
    write_season,
)

(
    PASSER,
    DUELLIST,
    KICKER,
    STRIKER,
    EVER_PRESENT,
    REPLACED,
    ON_AND_OFF,
    RESTED,
    STRANGER,
) = range(1, 10)


def _make_mixed_events(player_id: int) -> list[dict]:
    """Build events that yield pass accuracy 0.8, duel efficiency 0.4, one shot on target, two fouls and an own goal."""
    passes = [make_event(player_id, PASS, 1801)] * 4 + [
        make_event(player_id, PASS, 1802)
    ]
    duels = [make_event(player_id, DUEL, 703)] * 2 + [
        make_event(player_id, DUEL, 701)
    ] * 3
    return [
        *passes,
        *duels,
        make_event(player_id, SHOT, 1801),
        *[make_event(player_id, FOUL)] * 2,
        make_event(player_id, OWN_GOAL),
    ]


def write_worked_example_season(folder: Path) -> str:
    """Write a two-match season in which each player exercises one rule. Every event is duplicated."""
    events = [
        *[
            make_event(PASSER, PASS, *tags)
            for tags in ([1801], [1801, 302], [1802], [1802, 302], [302], [])
        ],
        *[
            make_event(DUELLIST, DUEL, *tags)
            for tags in ([703], [702, 703], [703, 701], [])
        ],
        make_event(DUELLIST, 7, 1801, 101, 102, sub_event_code=35),
        make_event(KICKER, FREE_KICK, 1801),
        make_event(KICKER, FREE_KICK, 1801, 101, sub_event_code=35),
        make_event(KICKER, FREE_KICK, sub_event_code=35),
        *[
            make_event(STRIKER, SHOT, *tags)
            for tags in ([1801, 101], [1801], [101], [])
        ],
        *_make_mixed_events(EVER_PRESENT),
        *_make_mixed_events(REPLACED),
        make_event(STRANGER, PASS, 1801),
        make_event(None, PASS, 1801),
    ]
    home = make_team([PASSER, EVER_PRESENT, STRANGER])
    away = make_team(
        [DUELLIST, REPLACED], (ON_AND_OFF, REPLACED, 45), (KICKER, ON_AND_OFF, 80)
    )
    # The later match has the lower ID. The revised header for match 1 is ignored because only the first header is used.
    headers = [
        make_header(1, {1: home, 2: away}),
        make_header(0, {1: make_team([EVER_PRESENT])}, KICKOFF + timedelta(days=7)),
        make_header(1, {1: make_team([RESTED])}),
    ]
    players = [
        {
            "player_id": PASSER,
            "num_acc_normal_pass": 2,
            "num_normal_pass": 3,
            "duel_eff": 0.25,
            "rating": 9.0,
        },
        *[
            {"player_id": player_id, "goals": 10}
            for player_id in range(PASSER, STRANGER)
        ],
    ]
    pairs = [
        (EVER_PRESENT, PASSER),
        (PASSER, RESTED),
        (PASSER, PASSER),
        (PASSER, STRANGER),
        (None, PASSER),
    ]
    return write_season(
        folder,
        match_events=add_row_numbers(events, "event_id", "seq") * 2,
        match_headers=add_row_numbers(headers, "header_no"),
        players=add_row_numbers(players, "row_no"),
        pair_requests=add_row_numbers(
            [{"asked_at": KICKOFF, "player_a": a, "player_b": b} for a, b in pairs],
            "request_id",
        ),
    )
