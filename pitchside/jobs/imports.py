"""Import raw CSV and JSON files into a season folder as input tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources.exports import parse_export
from pitchside.sources.schemas import PROFILE_COLUMN_TYPES, TEAM_COLUMN_TYPES
from pitchside.sources.tables import get_table_path
from pitchside.sources.text import read_archives, read_lines


def _read_register(
    spark: SparkSession, path: str, fields: Mapping[str, str], id_field: str
) -> DataFrame:
    valid_records = parse_export(read_lines(spark, path), fields, id_field).filter(
        "reason IS NULL"
    )
    return valid_records.selectExpr("line_no AS row_no", *fields)


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "players": partial(
        _read_register, fields=PROFILE_COLUMN_TYPES, id_field="player_id"
    ),
    "teams": partial(_read_register, fields=TEAM_COLUMN_TYPES, id_field="team_id"),
    "player_csv": read_lines,
    "team_csv": read_lines,
    "feed_lines": read_lines,
    "feed_archives": read_archives,
}


def import_files(
    spark: SparkSession, table_name: str, source_path: str, season_folder: str
) -> None:
    """Import the files at `source_path` as a Parquet table, which must not already exist in the season.

    The `players` and `teams` tables store the valid records of a CSV export; the other tables store the raw text.
    """
    READERS[table_name](spark, source_path).write.parquet(
        get_table_path(season_folder, table_name)
    )
