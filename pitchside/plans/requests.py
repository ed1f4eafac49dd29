"""Queries that serve the player pair and line-up requests stored with a season."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import requests
from pitchside.season import Season


def pair_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested pair's current chemistry, or the initial value if they have never shared a match."""
    season = Season(spark, folder)
    return requests.lookup_pairs(
        season.table("pair_requests"), season.chemistry, season.players
    )


def pair_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested pair's ratings and chemistry as of the request time."""
    season = Season(spark, folder)
    return requests.pair_lookup_as_of(
        season.table("pair_requests"), season.history, season.players
    )


def lineup_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean current rating and pairwise chemistry of each user-selected line-up."""
    season = Season(spark, folder)
    return requests.lineup_strength(
        season.table("lineup_requests"), season.ratings, season.chemistry
    )


def lineup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line-up's points in the two weeks after its request, and its rank among that week's requests."""
    season = Season(spark, folder)
    return requests.compute_lineup_points(
        season.table("lineup_requests"), season.performances
    )
