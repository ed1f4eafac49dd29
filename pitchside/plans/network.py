"""Graph queries on a stored season's chemistry network."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import network
from pitchside.analytics.ratings import get_latest_ratings
from pitchside.season import Season


def chemistry_trios(spark: SparkSession, folder: str) -> DataFrame:
    """Find all triangles in which each player pair has good chemistry from at least three matches together."""
    return network.find_triangles(Season(spark, folder).chemistry)


def chemistry_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of players linked by established good chemistry."""
    season = Season(spark, folder)
    return network.find_player_components(season.chemistry, season.history)


def chemistry_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's PageRank centrality among team-mates with good chemistry."""
    return network.compute_player_pagerank(Season(spark, folder).chemistry)


def chemistry_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the chemistry network, which may span teams because of transfers."""
    season = Season(spark, folder)
    return network.communities(season.chemistry, get_latest_ratings(season.history))
