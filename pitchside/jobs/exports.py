"""Load the player and team CSV exports, and upsert later player exports into the profile table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pitchside.analytics.register import build_initial_profiles
from pitchside.files import materialize
from pitchside.sources.exports import accepted_records, parse_export, rejected_lines
from pitchside.sources.schemas import (
    CAREER_STAT_COLUMNS,
    LINES_SCHEMA,
    PERSONAL_DETAIL_COLUMNS,
    PROFILE_COLUMN_TYPES,
    TEAM_COLUMN_TYPES,
    build_ddl,
)
from pitchside.sources.store import Store, Table, Transaction

PROFILES = Table("profiles", build_ddl(PROFILE_COLUMN_TYPES), ("player_id",))
TEAMS = Table("teams", "team_id bigint, team_name string", ("team_id",))
REJECTED_PLAYER_LINES = Table("rejected_player_lines", f"{LINES_SCHEMA}, reason string")
REJECTED_TEAM_LINES = Table("rejected_team_lines", f"{LINES_SCHEMA}, reason string")
LAST_MERGE = Table(
    "last_merge",
    f"{build_ddl(PROFILE_COLUMN_TYPES)}, merge_action string",
    ("player_id",),
)


def _validate_and_deduplicate(
    txn: Transaction,
    lines: DataFrame,
    fields: Mapping[str, str],
    id_field: str,
    reject_table: Table,
) -> DataFrame:
    """Write the export's invalid lines to `reject_table` and return the valid records, deduplicated by ID."""
    parsed = materialize(parse_export(lines, fields, id_field))
    txn.replace(reject_table, rejected_lines(parsed))
    return accepted_records(parsed, id_field)


def load_players(store: Store, lines: DataFrame) -> None:
    """Overwrite the profile table with a player export, saving rejected lines for inspection."""
    with store.transaction() as txn:
        txn.replace(
            PROFILES,
            _validate_and_deduplicate(
                txn, lines, PROFILE_COLUMN_TYPES, "player_id", REJECTED_PLAYER_LINES
            ),
        )


def load_teams(store: Store, lines: DataFrame) -> None:
    """Overwrite the team table with a team export, saving rejected lines for inspection."""
    with store.transaction() as txn:
        txn.replace(
            TEAMS,
            _validate_and_deduplicate(
                txn, lines, TEAM_COLUMN_TYPES, "team_id", REJECTED_TEAM_LINES
            ),
        )


def load_register(store: Store, players: DataFrame) -> None:
    """Overwrite the profile table with initial profiles built from the player register."""
    with store.transaction() as txn:
        txn.replace(PROFILES, build_initial_profiles(players))


def get_changed_profiles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the profiles to insert or update. Updates change personal details only, never career stats or ratings."""
    details_unchanged = " AND ".join(
        f"{name} <=> stored.{name}" for name in PERSONAL_DETAIL_COLUMNS
    )
    stat_exprs = [
        f"IF(stored IS NULL, {name}, stored.{name}) AS {name}"
        for name in (*CAREER_STAT_COLUMNS, "rating")
    ]
    return (
        incoming.join(
            existing.selectExpr("player_id", "struct(*) AS stored"), "player_id", "left"
        )
        .filter(f"stored IS NULL OR NOT ({details_unchanged})")
        .selectExpr(
            "player_id",
            *PERSONAL_DETAIL_COLUMNS,
            *stat_exprs,
            "IF(stored IS NULL, 'inserted', 'updated') AS merge_action",
        )
    )


def merge_players(store: Store, lines: DataFrame) -> None:
    """Upsert a player export into the profile table. Only new and changed profiles are written."""
    with store.transaction() as txn:
        incoming = _validate_and_deduplicate(
            txn, lines, PROFILE_COLUMN_TYPES, "player_id", REJECTED_PLAYER_LINES
        )
        txn.replace(
            LAST_MERGE,
            get_changed_profiles(txn.read(PROFILES), incoming),
            also_into=PROFILES,
        )


def build_merge_report(store: Store) -> DataFrame:
    """Return every stored profile with its action in the last merge: inserted, updated or unchanged."""
    actions = store.read(LAST_MERGE).select("player_id", "merge_action")
    report = store.read(PROFILES).join(actions, "player_id", "left")
    return report.selectExpr(
        *PROFILE_COLUMN_TYPES, "coalesce(merge_action, 'unchanged') AS merge_action"
    )
