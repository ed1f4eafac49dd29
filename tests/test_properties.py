"""Fuzz parsers and ratios against plain Python. All input text is synthetic and deliberately corrupted."""

import json
import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.analytics.counters import count_events
from pitchside.functions.metrics import efficiencies
from pitchside.sources import exports, feed
from pitchside.sources.schemas import LINES_SCHEMA, TEAM_COLUMN_TYPES
from tests.comparing import frame


def _generate_corrupted_lines(
    originals: list[str], insertions: list[str], n_lines: int
) -> list[tuple[int, str]]:
    """Generate numbered lines by applying up to three deletions, insertions or replacements to a random original."""
    rng, lines = Random(0), []
    for line_no in range(n_lines):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *insertions])
                + text[offset + rng.choice([0, 0, 1, 1, 3]) :]
            )
        lines.append((line_no, text))
    return lines


def _is_int64(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _parse_feed_line(text: str) -> tuple[str, dict]:
    try:
        fields = json.loads(text, parse_constant=int)
    except ValueError:
        return "malformed", {}
    if not isinstance(fields, dict):
        return "malformed", {}
    if "eventId" in fields:
        is_valid = all(
            _is_int64(fields.get(key)) for key in ("id", "eventId", "matchId")
        )
        return "event" if is_valid else "bad_event", fields
    is_valid = _is_int64(fields.get("wyId")) and isinstance(
        fields.get("teamsData"), dict
    )
    return "header" if is_valid else "bad_header", fields


def test_feed_parser_matches_python_reference_on_corrupted_lines(spark):
    originals = [
        '{"tags":[{"id":1},{"id":2}],"playerId":3,"eventId":8,"matchId":4,"id":5}',
        '{"id":5,"eventId":8,"playerId":[3],"tags":[[],{"id":{}},{"id":7,"x":[1]}],"matchId":4,"ts":{"a":"b"}}',
        '{"eventId":8,"tags":{"id":1},"matchId":4,"subEventId":"","id":5,"other":["\\n",{"id":6}]}',
        '{"wyId":4,"teamsData":{"1":{"score":2}}}',
        '{"teamsData":{"1":[],"1":{"side":"a","side":1e999}},"wyId":4}',
    ]
    insertions = [
        *'{}[]",:.-e0 \t\n\\/\x00é\ufeff',
        "null",
        "NaN",
        "9" * 19,
        "9" * 40,
        '"x":1,',
    ]
    lines = _generate_corrupted_lines(originals, insertions, 20_000)
    lines_df = frame(spark, lines, LINES_SCHEMA)
    reference = {line_no: _parse_feed_line(text) for line_no, text in lines}

    kinds = dict(feed.classify_lines(lines_df).select("line_no", "kind").collect())
    assert [
        (text, kinds[line_no])
        for line_no, text in lines
        if kinds[line_no] != reference[line_no][0]
    ] == []
    header_line_nos = {
        row.header_no for row in feed.parse_header_lines(lines_df).collect()
    }
    assert header_line_nos == {
        line_no for line_no, kind in kinds.items() if kind == "header"
    }

    events = feed.parse_event_lines(lines_df).collect()
    assert {event.line_no for event in events} == {
        line_no for line_no, kind in kinds.items() if kind == "event"
    }
    for event in events:
        player_id, tags = (
            reference[event.line_no][1].get(key) for key in ("playerId", "tags")
        )
        tag_ids = (
            [tag.get("id") for tag in tags if isinstance(tag, dict)]
            if isinstance(tags, list)
            else []
        )
        expected = (
            player_id if _is_int64(player_id) else None,
            list(filter(_is_int64, tag_ids)),
        )
        assert (event.player_id, event.tag_ids) == expected, lines[event.line_no]


def _parse_team_line(text: str) -> tuple[str | None, int] | None:
    fields = re.findall(r'("(?:[^"]|"")*"|[^,"][^,]*|),', text + ",")
    if ",".join(fields) != text:
        return None
    name, team_id, *_ = [
        field[1:-1].replace('""', '"') if field[:1] == '"' else field
        for field in (*fields, "")
    ]
    return (name or None, int(team_id)) if re.fullmatch("-?[0-9]+", team_id) else None


def test_csv_parser_matches_python_reference_on_corrupted_lines(spark):
    originals = [
        '"A ""B"", C",12',
        "Plain,3",
        ' x ,"45","y"',
        '"",6',
        '"""",7,',
        'a""b,8',
    ]
    lines = _generate_corrupted_lines(
        originals, [*"\",, \t\r\n\\'#-\x00é\ufeff", '""'], 20_000
    )
    valid_df = exports.parse_export(
        frame(spark, lines, LINES_SCHEMA), TEAM_COLUMN_TYPES, "team_id"
    ).filter("reason IS NULL")
    actual = {row.line_no: (row.team_name, row.team_id) for row in valid_df.collect()}
    assert [
        (text, actual.get(line_no))
        for line_no, text in lines
        if actual.get(line_no) != _parse_team_line(text)
    ] == []


_EVENT_STRATEGY = st.tuples(
    st.integers(0, 2),
    st.sampled_from([1, 2, 3, 8, 10]),
    st.sampled_from([35, 80]),
    st.lists(st.sampled_from([101, 302, 701, 702, 703, 1801, 1802]), min_size=1),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(-(2**63), 2**63 - 1), _EVENT_STRATEGY, min_size=30))
def test_ratios_stay_in_range_and_ignore_row_order_and_duplicates(spark, events):
    def compute_ratios(rows: list[tuple]) -> list:
        schema = "event_id bigint, player_id bigint, event_code int, sub_event_code int, tag_ids array<int>"
        counts_df = count_events(frame(spark, rows, schema), ["player_id"])
        return sorted(
            counts_df.select("player_id", "n_events", *efficiencies()).collect()
        )

    rows = [(event_id, *fields) for event_id, fields in events.items()]
    actual = compute_ratios(rows)
    assert actual == compute_ratios(rows[::-1] + rows[::2])
    assert sum(row.n_events for row in actual) == len(rows)
    for row in actual:
        assert all(
            0 <= ratio <= 1
            for ratio in (row.pass_acc, row.duel_eff, row.shots_eff, row.fkick_eff / 2)
        )
