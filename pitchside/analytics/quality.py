"""Data quality checks: invalid headers, header revisions, and events inconsistent with the team sheets."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.analytics.counters import (
    MATCH_PLAYER_KEYS,
    count_events,
    count_flagged_events,
)
from pitchside.analytics.events import deduplicate_events, with_counter_flags
from pitchside.analytics.register import player_ids
from pitchside.analytics.sheets import get_first_headers, participants
from pitchside.functions.events import counter_condition, is_late, sum_aggregates
from pitchside.operators.joins import lookup_join

LINEUP_SIZE = 11

_HEADER_KEYS = ("header_no", "match_id")
_PARTICIPATION_COLUMNS = ("team_id", "started", "sub_minute")


def _find_invalid_headers(
    headers: DataFrame, players: DataFrame, teams: DataFrame
) -> dict[str, DataFrame]:
    first_headers = headers.groupBy("match_id").agg(
        F.min("header_no").alias("header_no")
    )
    sheets = headers.selectExpr(
        *_HEADER_KEYS, "explode(teams_data) AS (team_key, team)"
    ).selectExpr(
        *_HEADER_KEYS,
        "team_key",
        "coalesce(team.formation.lineup.player_id, array()) AS lineup",
        "coalesce(team.formation.substitutions, array()) AS changes",
    )
    player_ids_expr = (
        "array_compact(concat(lineup, changes.player_in, changes.player_out))"
    )
    sheet_players = sheets.selectExpr(
        *_HEADER_KEYS, f"explode(array_distinct({player_ids_expr})) AS player_id"
    )
    team_keys = teams.selectExpr("string(team_id) AS team_key").distinct()
    teams_per_player = sheet_players.groupBy(*_HEADER_KEYS, "player_id").count()
    return {
        "repeated_match": headers.join(first_headers, "header_no", "left_anti"),
        "not_two_teams": headers.filter("NOT (size(teams_data) <=> 2)"),
        "unknown_team": lookup_join(
            sheets.select(*_HEADER_KEYS, "team_key"),
            team_keys,
            ["team_key"],
            "left_anti",
        ),
        "lineup_not_eleven": sheets.filter(
            f"size(lineup) != {LINEUP_SIZE} OR size(array_distinct(array_compact(lineup))) != {LINEUP_SIZE}"
        ),
        "unknown_player": lookup_join(
            sheet_players, player_ids(players), ["player_id"], "left_anti"
        ),
        "player_in_two_teams": teams_per_player.filter("count > 1"),
        "incomplete_substitution": sheets.filter(
            "exists(changes, it -> it.player_in IS NULL OR it.player_out IS NULL OR it.sub_minute IS NULL)"
        ),
    }


def find_header_issues(
    headers: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one row per header and failed validation check."""
    issue_dfs = [
        invalid_headers.select("header_no", F.lit(issue).alias("issue"), "match_id")
        for issue, invalid_headers in _find_invalid_headers(
            headers, players, teams
        ).items()
    ]
    return reduce(DataFrame.union, issue_dfs).distinct()


def find_header_revisions(headers: DataFrame) -> DataFrame:
    """Find players whose participation differs between a match's first and last header."""
    header_versions = (
        headers.groupBy("match_id")
        .agg(F.min("header_no").alias("old"), F.max("header_no").alias("new"))
        .filter("old != new")
    )

    def get_participant_snapshot(version: str) -> DataFrame:
        selected_headers = headers.join(
            header_versions.selectExpr(f"{version} AS header_no"),
            "header_no",
            "left_semi",
        )
        return participants(selected_headers).select(
            *MATCH_PLAYER_KEYS, F.struct(*_PARTICIPATION_COLUMNS).alias(version)
        )

    return (
        get_participant_snapshot("old")
        .join(get_participant_snapshot("new"), list(MATCH_PLAYER_KEYS), "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            *MATCH_PLAYER_KEYS,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            *[
                f"{version}.{name} AS {version}_{name}"
                for name in _PARTICIPATION_COLUMNS
                for version in ("old", "new")
            ],
        )
    )


def find_lineup_mismatches(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Find participants with no events, and players who have events but are missing from the team sheets."""
    event_counts = count_events(
        events.filter("player_id IS NOT NULL"), MATCH_PLAYER_KEYS, counters=()
    )
    match_participants = participants(get_first_headers(headers)).select(
        *MATCH_PLAYER_KEYS, "team_id"
    )
    unmatched = match_participants.join(
        event_counts, list(MATCH_PLAYER_KEYS), "full"
    ).filter("team_id IS NULL OR n_events IS NULL")
    matches_with_header = headers.selectExpr("match_id", "true AS announced").distinct()
    return lookup_join(
        unmatched, matches_with_header, ["match_id"], "left", sizes=events
    ).selectExpr(
        *MATCH_PLAYER_KEYS,
        "CASE WHEN n_events IS NULL THEN 'no_events' WHEN announced THEN 'not_on_sheet' ELSE 'no_header' END AS issue",
        "team_id",
        "coalesce(n_events, 0) AS n_events",
    )


def score_gaps(events: DataFrame, match_participants: DataFrame) -> DataFrame:
    """Reconcile each team's reported score with its participants' goals plus the opponents' own goals."""
    goal_events = with_counter_flags(events).filter(
        f"{counter_condition('goals')} OR {counter_condition('own_goals')}"
    )
    goal_counts = count_flagged_events(
        deduplicate_events(goal_events, *MATCH_PLAYER_KEYS, "marks"),
        MATCH_PLAYER_KEYS,
        ("goals", "own_goals"),
    )
    team_totals = (
        match_participants.join(goal_counts, list(MATCH_PLAYER_KEYS), "left")
        .groupBy("match_id", "team_id")
        .agg(
            F.expr("bigint(max(team_score)) AS reported_score"),
            *sum_aggregates("goals", "own_goals"),
        )
        .withColumn(
            "own_goals_received",
            F.sum("own_goals").over(Window.partitionBy("match_id"))
            - F.col("own_goals"),
        )
    )
    return team_totals.selectExpr(
        "match_id",
        "team_id",
        "reported_score",
        "goals AS goals_scored",
        "own_goals_received",
        "reported_score - goals - own_goals_received AS score_gap",
    )


def build_delivery_report(
    events: DataFrame, headers: DataFrame, players: DataFrame
) -> DataFrame:
    """Count headers, raw rows, distinct events, late events and events with a null or unknown player, per match."""
    per_player = count_events(
        events.withColumn("late", is_late()), (*MATCH_PLAYER_KEYS, "late"), counters=()
    )
    registered_players = player_ids(players).withColumn("known", F.lit(True))
    metric_filters = {
        "n_events": "true",
        "late_events": "late",
        "null_player_events": "player_id IS NULL",
        "unknown_events": "player_id IS NOT NULL AND known IS NULL",
    }
    event_counts = (
        lookup_join(per_player, registered_players, ["player_id"], "left", sizes=events)
        .groupBy("match_id")
        .agg(
            *[
                F.expr(f"sum(n_events) FILTER (WHERE {condition}) AS {name}")
                for name, condition in metric_filters.items()
            ]
        )
    )
    delivery_stats = events.groupBy("match_id").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received"),
    )
    header_counts = headers.groupBy("match_id").agg(F.count("*").alias("n_headers"))
    return (
        header_counts.join(
            delivery_stats.join(event_counts, "match_id"), "match_id", "full"
        )
        .select(
            "match_id",
            "n_headers",
            "n_rows",
            *metric_filters,
            "first_ts",
            "last_ts",
            "last_received",
        )
        .fillna(0)
    )
