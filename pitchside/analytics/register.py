"""Player and team reference data. IDs may be duplicated; deduplication keeps the first record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import lookup_join
from pitchside.operators.picks import first_per_key
from pitchside.sources.schemas import PROFILE_COLUMN_TYPES

# Number of slots per role in a 4-4-2 formation.
FORMATION = {"GK": 1, "DF": 4, "MD": 4, "FW": 2}
ROLES = tuple(FORMATION)


def slots_for_role() -> Column:
    """Return the number of formation slots for `player_role`, or null for an unknown role."""
    cases = " ".join(f"WHEN '{role}' THEN {slots}" for role, slots in FORMATION.items())
    return F.expr(f"CASE player_role {cases} END")


def build_initial_profiles(players: DataFrame) -> DataFrame:
    """Build one profile per player, filling numeric nulls with 0 and preserving null strings and dates."""
    return first_per_key(players, ["player_id"], "row_no").selectExpr(
        *[
            f"coalesce({name}, 0) AS {name}" if _is_numeric_field(name) else name
            for name in PROFILE_COLUMN_TYPES
        ]
    )


def _is_numeric_field(name: str) -> bool:
    return name != "player_id" and PROFILE_COLUMN_TYPES[name] in ("bigint", "double")


def get_team_names(teams: DataFrame) -> DataFrame:
    """Return one name per registered team."""
    return first_per_key(
        teams.filter("team_id IS NOT NULL"), ["team_id"], "row_no"
    ).select("team_id", "team_name")


def player_ids(players: DataFrame) -> DataFrame:
    """Return the distinct registered player IDs."""
    return players.select("player_id").distinct()


def filter_registered_players(
    df: DataFrame, players: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Keep only rows whose `player_id` is registered."""
    return lookup_join(
        df, player_ids(players), ["player_id"], "left_semi", sizes
    ).select(*df.columns)


def get_profiles(players: DataFrame, *columns: str) -> DataFrame:
    """Return one row per registered `player_id`, with the requested columns unchanged."""
    return first_per_key(
        players.select("player_id", "row_no", *columns), ["player_id"], "row_no"
    ).drop("row_no")


def with_profile(
    df: DataFrame, players: DataFrame, *columns: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Add the requested profile columns with a many-to-one join on `player_id`, dropping unregistered players."""
    return lookup_join(
        df, get_profiles(players, *columns), ["player_id"], sizes=sizes
    ).select(*df.columns, *columns)


def with_team_name(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `team_name`, which is null for unregistered teams."""
    return lookup_join(df, get_team_names(teams), ["team_id"], "left")
