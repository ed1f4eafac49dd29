"""Tests for parsing CSV exports, feed lines and archives. All corrupt lines and files here are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from pitchside.analytics.events import deduplicate_events
from pitchside.analytics.sheets import get_first_headers, participants
from pitchside.files import materialize
from pitchside.jobs.feed import write_feeds
from pitchside.plans.loads import produce_feed
from pitchside.plans.matches import feed_json
from pitchside.season import Season
from pitchside.sources import exports, feed, text
from pitchside.sources.archives import (
    parse_archives,
    build_archive_feeds,
    unreadable_files,
)
from pitchside.sources.schemas import (
    LINES_SCHEMA,
    PROFILE_COLUMN_TYPES,
    TABLE_SCHEMAS,
    TEAM_COLUMN_TYPES,
)
from tests.comparing import assert_same_rows, run_reference_sql, frame

pytestmark = pytest.mark.side_by_side

_EVENT_JSON = '{"eventId": 8, "id": 1, "matchId": 2}'


def _make_lines_df(spark, lines):
    return frame(spark, list(enumerate(lines)), LINES_SCHEMA)


def test_line_must_be_exactly_one_json_object(spark):
    expected_kinds = {
        None: "blank",
        "\t \r\n": "blank",
        "\xa0": "malformed",
        f" {_EVENT_JSON}\r": "event",
        '{"\\u0065ventId": 8, "id": -9223372036854775808, "matchId": 2, "tags": {}}': "event",
        f"{_EVENT_JSON} x": "malformed",
        f"{_EVENT_JSON}{_EVENT_JSON}": "malformed",
        f"{_EVENT_JSON},{_EVENT_JSON}": "malformed",
        f"{_EVENT_JSON}]}}": "malformed",
        f"[{_EVENT_JSON}]": "malformed",
        _EVENT_JSON[:-1]: "malformed",
        _EVENT_JSON.replace('"', "'"): "malformed",
        _EVENT_JSON.replace("}", ",}"): "malformed",
        _EVENT_JSON.replace("8", "08"): "malformed",
        _EVENT_JSON.replace("8", "NaN"): "malformed",
        '"text"': "malformed",
        _EVENT_JSON.replace("8", "8e0"): "bad_event",
        _EVENT_JSON.replace("8", '"8"'): "bad_event",
        _EVENT_JSON.replace("8", "true"): "bad_event",
        _EVENT_JSON.replace("8", "null"): "bad_event",
        '{"wyId": 2, "teamsData": {}}': "header",
        '{"wyId": 2, "teamsData": {"1": 5}, "kickoff": [], "inner": {"eventId": 8}}': "header",
        '{"wyId": 2, "teamsData": null}': "bad_header",
        '{"wyId": 2, "teamsData": "{}"}': "bad_header",
        '{"wyId": 2.0, "teamsData": {}}': "bad_header",
        "{}": "bad_header",
    }
    assert {
        row.line_text: row.kind
        for row in feed.classify_lines(_make_lines_df(spark, expected_kinds)).collect()
    } == expected_kinds


def test_invalid_field_does_not_invalidate_event(spark):
    edge_case_fields = [
        {
            "playerId": 5,
            "subEventId": "",
            "ts": "2023-08-09T20:00:26.160Z",
            "tags": [{"id": 7}, {"id": 7}],
        },
        {
            "playerId": {"id": 9},
            "subEventId": [1],
            "ts": "2023-08-09T20:00:26Z",
            "tags": [{"id": 1.0}, 2, {"id": 3}],
        },
        {
            "playerId": 2**63,
            "subEventId": 35,
            "ts": "2023-08-09T24:00:00.000Z",
            "tags": [{"id": None}],
        },
        {"ts": "2023-08-09T23:59:60.000Z", "tags": '[{"id": 1}]'},
    ]
    lines = [
        json.dumps(fields | json.loads(_EVENT_JSON)) for fields in edge_case_fields
    ]
    events = (
        feed.parse_event_lines(_make_lines_df(spark, lines))
        .orderBy("line_no")
        .toArrow()
        .to_pydict()
    )
    assert events["event_id"] == [1] * 4
    assert events["player_id"] == [5, None, None, None]
    assert events["sub_event_code"] == [None, None, 35, None]
    assert events["ts"] == [
        datetime(2023, 8, 9, 20, 0, 26, 160_000, UTC),
        None,
        None,
        None,
    ]
    assert events["tag_ids"] == [[7, 7], [3], [], []]


def test_header_player_ids_must_be_json_integers(spark):
    values = [
        "7",
        "-7",
        "9223372036854775807",
        "9223372036854775808",
        "7.0",
        "7e0",
        '"7"',
        "true",
        "[7]",
    ]
    lineup = ", ".join(f'{{"playerId": {value}}}' for value in values)
    line = (
        '{"wyId": 1, "teamsData": {"1": {"formation": {"lineup": [' + lineup + "]}}}}"
    )
    (player_ids,) = (
        feed.parse_header_lines(_make_lines_df(spark, [line]))
        .selectExpr("teams_data['1'].formation.lineup.player_id")
        .first()
    )
    assert player_ids == [7, -7, 2**63 - 1, *[None] * 6]


def test_tolerates_duplicate_and_unknown_keys_without_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    team_json = '{"side": "home", "side": "a\\"way", "score": "1", "formation": {"lineup": [{"playerId":4,"playerId":5}]}}'
    lines = [
        '{"id": 3, "eventId": 8, "matchId": 1, "_seal": "x"}',
        '{"id": 4, "eventId": 8, "matchId": 1, "subEventId": "", "tags": [{"id": 1801, "n": 1, "n": 1}], "_seal": {}}',
        '{"id": 5, "eventId": 8, "matchId": 1, "tags": ["{\\"id\\": 1}", [{"id": 2}], {"_id": 3}, {"id": 1e400}]}',
        '{"id": 6, "eventId": 8, "matchId": 1, "id": "six"}',
        '{"wyId": 1, "teamsData": {"7": {"side": 0}, "8": {"side": 0}, "7": '
        + team_json
        + "}}",
    ]
    lines_df = _make_lines_df(spark, lines)
    kinds = [
        row.kind for row in feed.classify_lines(lines_df).orderBy("line_no").collect()
    ]
    assert kinds == ["event", "event", "event", "bad_event", "header"]
    assert dict(
        feed.parse_event_lines(lines_df).select("event_id", "tag_ids").collect()
    ) == {3: [], 4: [1801], 5: []}
    (header,) = feed.parse_header_lines(lines_df).collect()
    assert header.teams_data == {
        "7": ('a"way', None, ([(5,)], None, None)),
        "8": (None, None, None),
    }


def test_archive_parsing_preserves_raw_json_text(spark):
    objects = [
        '{"matchId":1,"id":7.0}',
        '{"matchId":1,"x":1,"x":1e400, "s":"a\\n], {é"}',
        '{"matchId":2,"matchId":3}',
    ]
    unreadable = [
        "[1,]",
        "[,1]",
        "[1 2]",
        "[NaN]",
        "[1]]",
        "[1][2]",
        "[",
        "['a']",
        "[" * 100_000 + "]",
    ]
    files = [
        " [\n" + " ,\r\n".join(objects) + ', {"matchId":true}, {"matchId":1.0} ] ',
        "[ ]",
        *unreadable,
    ]
    archives_df = frame(
        spark,
        [(i, file, "[]") for i, file in enumerate(files)],
        TABLE_SCHEMAS["feed_archives"],
    )
    elements_df = parse_archives(archives_df)
    actual = (
        build_archive_feeds(elements_df)
        .orderBy("line_pos")
        .select("match_id", "line_text")
        .collect()
    )
    assert actual == list(zip([1, 1, 3], objects, strict=True))
    assert sorted(
        row.archive_id for row in unreadable_files(elements_df).collect()
    ) == list(range(2, len(files)))


def test_invalid_csv_lines_are_retained_with_rejection_reason(spark):
    valid_lines = [
        '"A ""B"", C",1',
        'un"quoted,2,"x"',
        ',"3"',
        "#4,4",
        '" back\\",5',
        '"two\nlines",6',
        "second,1",
    ]
    invalid_lines = {
        '"open,7': "broken_quotes",
        '"a"b,8': "broken_quotes",
        'a,9,"': "broken_quotes",
    }
    invalid_lines |= dict.fromkeys(["a", "a, 1", "a,1.0", "a,١", " "], "no_integer_id")
    parsed_df = exports.parse_export(
        _make_lines_df(spark, [None, "", "name,Id", *valid_lines, *invalid_lines]),
        TEAM_COLUMN_TYPES,
        "team_id",
    )
    names = {
        row.team_id: row.team_name
        for row in exports.accepted_records(parsed_df, "team_id").collect()
    }
    assert names == {
        1: 'A "B", C',
        2: 'un"quoted',
        3: None,
        4: "#4",
        5: " back\\",
        6: "two\nlines",
    }
    assert {
        row.line_text: row.reason for row in exports.rejected_lines(parsed_df).collect()
    } == invalid_lines


def test_unparseable_csv_field_does_not_affect_other_fields(strained_spark):
    line = ",North,1990-05-06,,,tall,,80,7,1.5,-2,,0.25"
    (profile,) = (
        exports.parse_export(
            _make_lines_df(strained_spark, [line]), PROFILE_COLUMN_TYPES, "player_id"
        )
        .toArrow()
        .to_pylist()
    )
    expected = {
        "player_name": None,
        "birth_date": datetime(1990, 5, 6, tzinfo=UTC),
        "height": 0,
        "weight": 80,
    }
    expected |= {
        "fouls": 0,
        "goals": -2,
        "pass_acc": 0.25,
        "rating": 0.0,
        "reason": None,
    }
    assert {name: profile[name] for name in expected} == expected


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_archive_feeds_have_header_before_each_run_of_events(
    spark, sample_season, odd_season, which
):
    def normalize_rows(table):
        rows = table.sort_by(
            [("archive_id", "ascending"), ("line_pos", "ascending")]
        ).to_pylist()
        return [
            row
            | {"line_text": json.dumps(json.loads(row["line_text"]), sort_keys=True)}
            for row in rows
        ]

    season = sample_season if which == "sample" else odd_season
    assert normalize_rows(produce_feed(spark, season).toArrow()) == normalize_rows(
        run_reference_sql(season, "archive_lines")
    )


def test_write_feeds_preserves_order_and_reports_unreadable_files(
    spark, odd_season, new_folder
):
    folder = new_folder()
    lines_df = write_feeds(
        Season(spark, odd_season).table("feed_archives"), str(folder)
    )
    (part_file,) = (folder / "feeds" / "archive_id=1").glob("part-*")
    expected = [
        row.line_text
        for row in lines_df.filter("archive_id = 1").orderBy("line_pos").collect()
    ]
    assert part_file.read_text().splitlines() == expected
    assert sorted(spark.read.json(str(folder / "unreadable_files")).collect()) == [
        (2, "headers", "missing"),
        (3, "headers", "not_a_json_array"),
        (4, "events", "not_a_json_array"),
        (5, "events", "not_a_json_array"),
        (5, "headers", "not_a_json_array"),
        (6, "events", "missing"),
    ]


def test_write_feeds_is_idempotent_and_does_not_overwrite_different_output(
    spark, odd_season, new_folder
):
    folder = new_folder()
    archives_df = Season(spark, odd_season).table("feed_archives")
    # Simulate a staging directory left by an interrupted run.
    (folder / ".feeds.0.draft" / "archive_id=1").mkdir(parents=True)
    assert_same_rows(
        write_feeds(archives_df, str(folder)), write_feeds(archives_df, str(folder))
    )
    with pytest.raises(FileExistsError):
        write_feeds(archives_df.filter("archive_id = 2"), str(folder))


def test_stream_lines_preserves_order_across_file_splits(spark, new_folder):
    session = spark.newSession()
    folder = new_folder()
    batches = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    lines = [f"line {i}" for i in range(900)] + [""] * 7000 + ["last"]
    (folder / "9.jsonl").write_text("\r\n".join(lines[:900]))
    (folder / "10.jsonl").write_text("\n".join(lines[900:]) + "\n")
    writer = text.stream_lines(session, str(folder)).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect()))
    writer.start(checkpointLocation=str(new_folder())).awaitTermination()
    assert [line for _, line in sorted(dict(*batches).items())] == lines


def test_season_round_trips_through_json(strained_spark, odd_season):
    season = Season(strained_spark, odd_season)
    lines_df = materialize(feed_json(strained_spark, odd_season))
    kinds_df = feed.classify_lines(lines_df).selectExpr(
        "line_no AS line_pos", "kind", "match_id"
    )
    assert_same_rows(
        kinds_df,
        run_reference_sql(odd_season, "interleaved_feed").select(kinds_df.columns),
    )

    event_columns = (
        "event_id",
        "match_id",
        "player_id",
        "ts",
        "int(event_code) AS code",
        "int(sub_event_code) AS sub_code",
    )
    stored_events_df = deduplicate_events(
        season.events,
        "match_id",
        "player_id",
        "ts",
        "event_code",
        "sub_event_code",
        "tags",
    )
    assert_same_rows(
        feed.parse_event_lines(lines_df).selectExpr(*event_columns, "tag_ids"),
        stored_events_df.selectExpr(
            *event_columns, "coalesce(array_compact(tags.id), array()) AS tag_ids"
        ),
    )

    participant_columns = (
        "match_id",
        "player_id",
        "team_id",
        "kickoff",
        "started",
        "int(sub_minute) AS sub_minute",
    )
    assert_same_rows(
        participants(get_first_headers(feed.parse_header_lines(lines_df))).selectExpr(
            *participant_columns
        ),
        season.participants.join(season.events, "match_id", "left_semi").selectExpr(
            *participant_columns
        ),
    )


def test_lines_are_numbered_in_order_across_files_and_splits(spark, new_folder):
    session, folder = spark.newSession(), new_folder()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"line {i}" if i % 7 else "" for i in range(1500)]
    (folder / "a.csv").write_text("\n".join(lines[:300]) + "\n")
    (folder / "b.csv").write_text("\r\n".join(lines[300:]))
    assert text.read_lines(session, str(folder)).orderBy("line_no").collect() == list(
        enumerate(lines, 1)
    )
