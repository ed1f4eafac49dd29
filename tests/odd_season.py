"""Generate a small season with malformed records, ties and skewed keys. All of its data is synthetic.

One player, one match and the duplicates of one event each account for about a third of the events. Timestamps are
coarse-grained so that ties and values exactly on period boundaries are common.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from pitchside.sources.schemas import CAREER_STAT_COLUMNS
from tests.seasons import (
    KICKOFF,
    make_event,
    make_header,
    lines,
    add_row_numbers,
    make_team,
    write_season,
)

SKEWED_PLAYER_ID = 1
SKEWED_MATCH_ID = 2**40
UNREGISTERED_PLAYER_ID = 999

_SQUADS = {
    7: list(range(10, 26)),
    30: list(range(-46, -30)),
    100: list(range(2**35, 2**35 + 16)),
    2**33: list(range(70, 86)),
}
_EXTRA_PLAYER_IDS = list(range(200, 340))
_ROLES = ["GK", "DF", "DF", "MD", "MD", "FW", "DF", "MD"]
_FEED_KEYS = {
    "player_id": "playerId",
    "player_in": "playerIn",
    "player_out": "playerOut",
    "sub_minute": "minute",
    "event_id": "id",
    "event_code": "eventId",
    "sub_event_code": "subEventId",
    "match_id": "matchId",
    "teams_data": "teamsData",
}
_EDGE_CASE_LINES = [
    None,
    "",
    " \t\r\n",
    "null",
    "[1, 2]",
    '{"heartbeat": 1}',
    '{"eventId": 8, "id": 5, "matchI',
    '{"eventId": 8, "id": 6, "matchId": 3} trailing',
    '{"eventId": null, "wyId": 3, "teamsData": {}}',
    '{"eventId": 8, "id": "7", "matchId": 3}',
    '{"eventId": 8.0, "id": 8, "matchId": 3}',
    '{"eventId": 8, "id": 9223372036854775808, "matchId": 3}',
    '{"EVENTID": 8, "ID": 9, "MATCHID": 3}',
    '{"eventId": 3, "id": -10, "matchId": 3, "playerId": 10, "subEventId": "", "ts": "2023-02-30T10:00:00.000Z"}',
    '{"eventId": 8, "id": -11, "matchId": 3, "playerId": 10, "tags": [7, {"id": "302"}, {"id": 1801}, null, {}]}',
    '{"eventId": 8, "id": -12, "matchId": 3, "playerId": "10", "tags": "none", "ts": 5, "more": {"id": 1}}',
    '{"wyId": "77", "teamsData": {}}',
    '{"wyId": 77, "teamsData": []}',
    '{"wyId": 78, "teamsData": {}}',
    '{"wyId": 79, "teamsData": {"7": {"formation": {"lineup": [{"playerId": 10}, 4], "substitutions": "null"}}}}',
]


def _generate_players(rng: Random) -> list[dict]:
    player_ids = [
        SKEWED_PLAYER_ID,
        *(player_id for squad in _SQUADS.values() for player_id in squad),
        *_EXTRA_PLAYER_IDS,
    ]
    records = [
        {
            "player_id": player_id,
            "player_name": rng.choice([None, "", f' "Zoë", {i} ', f"Игрок {i}"]),
            "player_role": rng.choices(
                [_ROLES[i % len(_ROLES)], "md", None], [20, 1, 1]
            )[0],
            "foot": rng.choice(["left", "Right", None]),
            "birth_area": rng.choice(["North", None]),
            "birth_date": rng.choices(
                [KICKOFF - timedelta(days=rng.uniform(5000, 17000)), None], [9, 1]
            )[0],
            "height": rng.choice([None, 0, 180]),
            **{
                name: rng.choice([None, None, 0, 3])
                for name in (*CAREER_STAT_COLUMNS, "rating")
            },
        }
        for i, player_id in enumerate(
            player_ids + rng.sample(player_ids, 10) + [SKEWED_PLAYER_ID] * 30
        )
    ]
    return add_row_numbers(records, "row_no")


def _generate_team_sheet(rng: Random, squad: list[int], side: str) -> dict:
    selected_ids = rng.sample(squad, 13)
    if side == "home":
        selected_ids[0] = SKEWED_PLAYER_ID
    selected_ids[1] = rng.choices(
        [selected_ids[1], None, UNREGISTERED_PLAYER_ID, selected_ids[2], 10],
        [6, 1, 1, 1, 2],
    )[0]
    substitutions = [
        (
            rng.choice([*selected_ids[11:], None]),
            rng.choice(selected_ids[8:]),
            rng.choice([0, 45, 60, 80, 95, None]),
        )
        for _ in range(rng.randrange(4))
    ]
    return make_team(
        selected_ids[:11],
        *substitutions,
        side=side,
        score=rng.choice([0, 0, 1, 1, 2, 3, None]),
    )


def _generate_headers(rng: Random) -> list[dict]:
    def generate_header(match_id: int) -> dict:
        team_sides = zip(rng.sample(sorted(_SQUADS), 2), ("home", "away"), strict=True)
        kickoff = KICKOFF + timedelta(
            days=rng.choice([0, 1, 15, 29, 30, 60, 61, 75]), hours=rng.choice([0, 9])
        )
        return make_header(
            match_id,
            {
                team_id: _generate_team_sheet(rng, _SQUADS[team_id], side)
                for team_id, side in team_sides
            },
            kickoff,
        )

    team_with_nulls = {
        "side": None,
        "score": 1,
        "formation": {"lineup": [None, {"player_id": 11}], "substitutions": [None]},
    }
    edge_case_headers = [
        make_header(50, None),
        make_header(51, {}),
        make_header(52, {7: None, 30: {"side": "away", "score": 0, "formation": None}}),
        make_header(
            53,
            {
                7: team_with_nulls,
                "x": make_team([12]),
                "007": make_team([]),
                "": make_team([13]),
            },
        ),
        make_header(
            54,
            {
                -5: make_team([14], (15, 14, -3)),
                8: make_team([14, 16]),
                9: make_team([], (17, 17, 50)),
            },
        ),
        make_header(
            55,
            {
                400: make_team(_EXTRA_PLAYER_IDS[:135]),
                401: make_team(_EXTRA_PLAYER_IDS[135:], side="away"),
            },
        ),
    ]
    base_headers = [
        generate_header(match_id) for match_id in (SKEWED_MATCH_ID, *range(-2, 17))
    ]
    return add_row_numbers(
        [
            *base_headers,
            *edge_case_headers,
            base_headers[1],
            generate_header(2),
            generate_header(3),
            generate_header(3),
            generate_header(50),
        ],
        "header_no",
    )


def _generate_events(rng: Random, headers: list[dict]) -> list[dict]:
    headers_by_match = {
        row["match_id"]: row
        for row in reversed([*headers, make_header(60, None)])
        if row["match_id"] != 16
    }
    tags = [101, 102, 302, 701, 702, 703, 1801, 1801, 1801, 1802, None]
    rows = []
    for match_id, header in headers_by_match.items():
        team_ids = [
            team_id
            for team_id in _SQUADS
            if str(team_id) in (header["teams_data"] or {})
        ]
        other_player_ids = [
            None,
            UNREGISTERED_PLAYER_ID,
            14,
            200,
            *(player_id for team_id in team_ids for player_id in _SQUADS[team_id]),
        ]
        for _ in range(900 if match_id == SKEWED_MATCH_ID else 70):
            ts = header["kickoff"] + timedelta(seconds=30 * rng.randrange(-3, 200))
            lag_seconds = rng.choices(
                [-1, 2.5, 3600, 3600.001, 7200, 30 * 86400], [1, 40, 1, 1, 2, 1]
            )[0]
            row = make_event(
                rng.choices([SKEWED_PLAYER_ID, rng.choice(other_player_ids)], [1, 2])[
                    0
                ],
                rng.choices([8, 1, 3, 10, 2, 102, 7], [12, 6, 3, 3, 3, 1, 1])[0],
                *rng.choices(tags, k=rng.randrange(5)),
                match_id=match_id,
                seq=rng.choices([len(rows) // 2 * 3, rng.randrange(4000)], [60, 1])[0],
                sub_event_code=rng.choice([35, 80, None]),
                ts=ts,
                received_at=ts + timedelta(seconds=lag_seconds),
            )
            rows.append(
                row
                | {
                    "tags": rng.choices(
                        [row["tags"], None, [None, *row["tags"]]], [20, 1, 1]
                    )[0]
                }
            )
    event_ids = rng.sample([*range(-6000, 6000), *range(2**62, 2**62 + 500)], len(rows))
    rows = [
        row | {"event_id": event_id}
        for row, event_id in zip(rows, event_ids, strict=True)
    ]
    skewed_event = next(
        row
        for row in rows
        if row["player_id"] == SKEWED_PLAYER_ID and row["event_code"] == 8
    )
    return rows + rng.sample(rows, 60) + [skewed_event] * 1300


def _to_feed_format(value):
    """Recursively convert a stored value to the feed's key names and timestamp format."""
    if isinstance(value, dict):
        return {
            _FEED_KEYS.get(key, key): _to_feed_format(item)
            for key, item in value.items()
        }
    if isinstance(value, list):
        return [_to_feed_format(item) for item in value]
    return f"{value:%Y-%m-%dT%H:%M:%S}.000Z" if isinstance(value, datetime) else value


def _generate_feed_lines(
    rng: Random, events: list[dict], headers: list[dict]
) -> list[dict]:
    messages, previous_match_id = [], None
    for row in sorted(events, key=lambda row: row["seq"]):
        if row["matchId"] != previous_match_id and rng.random() < 0.4:
            messages += [
                header for header in headers if header["wyId"] == row["matchId"]
            ]
        messages.append(row)
        previous_match_id = row["matchId"]
    raw_lines = [json.dumps(row) for row in messages]
    resent_events = [
        row | {"tags": [{"id": 1801}, {"id": 101}], "playerId": 11}
        for row in rng.sample(events, 40)
    ]
    for line in (*_EDGE_CASE_LINES, *map(json.dumps, resent_events + headers)):
        raw_lines.insert(rng.randrange(len(raw_lines)), line)
    return lines(raw_lines)


def _generate_archives(events: list[dict], headers: list[dict]) -> list[dict]:
    malformed_events = [
        7,
        None,
        {"matchId": None},
        {"matchId": "3"},
        {"matchId": 3, "note": 'a "line"\nbreak', "x": 1.5},
    ]
    archives = [
        (
            json.dumps(
                events[60:160] + malformed_events + events[:5] + events[:2], indent=2
            ),
            json.dumps([5, *headers[::-1]]),
        ),
        (json.dumps(events[600:700]), None),
        (json.dumps(events[700:720]), json.dumps(headers)[:-9]),
        (json.dumps(events[:9]) + "[]", json.dumps(headers)),
        (json.dumps(events[0]), ""),
        (None, "[]"),
    ]
    return add_row_numbers(
        [
            {"events_json": events_json, "headers_json": headers_json}
            for events_json, headers_json in archives
        ],
        "archive_id",
    )


def _generate_csv_exports() -> dict[str, list[dict]]:
    player_lines = [
        "name,birthArea,birthDate,foot,role,height,passportArea,weight,Id,fouls",
        '"Doe, ""JD""",North,1999-12-17,left,GK,190,South,80,10,1,2,3,0.75,4,5,6,7,0.5,8,0.9,extra',
        " padded ,,2001-02-03 04:05:06,,md,tall,,-1,5000",
        "later,,,,,,,,5000",
        "leap,,2001-02-29,,,1.5,,+3,-31,99999999999999999999,,,.5",
        '"open,,,,,,,,5001',
        '"shut"and more,,,,,,,,5002',
        'in"ner,"",,,,,,,"5003"',
        "short,North",
        "lettered,,,,,,,,12a",
        None,
        "",
    ]
    team_lines = [
        "name,Id",
        '"A, B",7',
        "again,7",
        ",-8,extra",
        "spaced, 9",
        '"open,10',
        "alone",
        None,
        "",
    ]
    return {"player_csv": lines(player_lines), "team_csv": lines(team_lines)}


def _generate_requests(rng: Random, headers: list[dict]) -> dict[str, list[dict]]:
    player_ids = [
        None,
        UNREGISTERED_PLAYER_ID,
        *[SKEWED_PLAYER_ID] * 20,
        *_EXTRA_PLAYER_IDS[:3],
        *(player_id for squad in _SQUADS.values() for player_id in squad),
    ]

    def generate_base_request() -> dict:
        return {
            "asked_at": rng.choice(headers)["kickoff"]
            - timedelta(hours=rng.choice([-1, 0, 5, 336]))
        }

    pairs = [rng.choices(player_ids, k=2) for _ in range(120)] + [
        (10, SKEWED_PLAYER_ID)
    ] * 60
    lineups = [rng.choices(player_ids, k=11) for _ in range(90)] + [
        None,
        [],
        [None],
        [10],
        [10, 10],
        _EXTRA_PLAYER_IDS + player_ids,
    ]
    return {
        "pair_requests": add_row_numbers(
            [
                generate_base_request() | {"player_a": a, "player_b": b}
                for a, b in pairs
            ],
            "request_id",
        ),
        "lineup_requests": add_row_numbers(
            [generate_base_request() | {"player_ids": lineup} for lineup in lineups],
            "request_id",
        ),
    }


def write_edge_case_season(output_dir: Path, seed: int = 0) -> str:
    """Write all tables of the edge-case season, each with its rows in random order."""
    rng = Random(seed)
    headers = _generate_headers(rng)
    events = _generate_events(rng, headers)
    feed_events = _to_feed_format(events)
    feed_headers = [
        {"wyId": row.pop("matchId"), **row} for row in _to_feed_format(headers)
    ]
    teams = [
        (7, "Rovers"),
        (7, "Renamed"),
        (30, None),
        (None, "Nameless"),
        (2**33, "Rovers"),
    ]
    tables = {
        "players": _generate_players(rng),
        "teams": add_row_numbers(
            [{"team_id": team_id, "team_name": name} for team_id, name in teams],
            "row_no",
        ),
        "match_headers": headers,
        "match_events": events,
        "feed_lines": _generate_feed_lines(rng, feed_events, feed_headers),
        "feed_archives": _generate_archives(feed_events, feed_headers),
        **_generate_csv_exports(),
        **_generate_requests(rng, headers),
    }
    return write_season(
        output_dir,
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
    )
