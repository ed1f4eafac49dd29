"""Data quality reports on a stored season."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import quality
from pitchside.season import Season


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issues in each match header that would distort ratings and chemistry."""
    season = Season(spark, folder)
    return quality.find_header_issues(season.headers, season.players, season.teams)


def header_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each match's first and last headers. Only the first is used for ratings."""
    return quality.find_header_revisions(Season(spark, folder).headers)


def reconcile_events_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Find players who are on a team sheet but have no events, or vice versa."""
    season = Season(spark, folder)
    return quality.find_lineup_mismatches(season.events, season.headers)


def reconcile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the difference between each reported score and the goal count derived from events."""
    season = Season(spark, folder)
    return quality.score_gaps(season.events, season.participants)


def match_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report completeness, duplicates and late arrivals for each match's data."""
    season = Season(spark, folder)
    return quality.build_delivery_report(season.events, season.headers, season.players)
