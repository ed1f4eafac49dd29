"""Queries for a stored season's performance scores, ratings and chemistry."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import chemistry, ratings
from pitchside.season import Season

_APPEARANCE = ("match_id", "player_id", "team_id", "kickoff")


def match_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's match contribution and performance score after foul and own-goal deductions."""
    appearances = Season(spark, folder).appearances
    return appearances.select(
        *_APPEARANCE, "factor", "contrib", "mfoul", "own_goals", "player_perf"
    )


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return player ratings before and after each match; each update averages the prior rating and the performance."""
    history = Season(spark, folder).history
    return history.select(
        *_APPEARANCE, "match_no", "player_perf", "prev_rating", "rating", "delta"
    )


def rating_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating and team of each registered player."""
    return Season(spark, folder).ratings


def opponent_adjusted_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's mean performance, adjusted up for strong opponents and down for weak ones."""
    return ratings.compute_opponent_adjusted_performance(
        Season(spark, folder).performances
    )


def chemistry_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's chemistry contribution for every pair of team-mates or opponents."""
    terms = chemistry.compute_chemistry_terms(Season(spark, folder).history)
    return terms.select("match_id", "p1", "p2", "same_team", "delta1", "delta2", "term")


def chemistry_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chemistry of each pair that has shared a match, with match counts as team-mates and opponents."""
    return Season(spark, folder).chemistry


def chemistry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player pair's chemistry after every shared match."""
    return chemistry.compute_chemistry_history(Season(spark, folder).history)


def squad_chemistry_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full chemistry matrix for each team's current squad."""
    season = Season(spark, folder)
    return chemistry.build_squad_matrix(
        ratings.get_latest_ratings(season.history), season.chemistry
    )


def best_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's top three team-mates by chemistry."""
    season = Season(spark, folder)
    return chemistry.find_best_partners(season.chemistry, season.players)


def prematch_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean pre-match rating and chemistry of each starting line-up."""
    return chemistry.compute_prematch_strength(Season(spark, folder).history)
