"""Queries that fit models to a stored season."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics.ratings import get_latest_ratings
from pitchside.models import (
    ageing,
    forecasts,
    partnerships,
    selection,
    signings,
    styles,
)
from pitchside.season import Season


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find each regular player's five nearest neighbours by season metrics, for scouting."""
    return styles.similar_players(Season(spark, folder).player_metrics)


def player_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster players into five playing styles using k-means on their season metrics."""
    return styles.style_clusters(Season(spark, folder).player_metrics)


def cold_start_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Impute ratings for players with few matches from established players in the same style cluster."""
    season = Season(spark, folder)
    return styles.cold_start_ratings(
        styles.style_clusters(season.player_metrics), season.ratings
    )


def role_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each regular player's role from their actions, to correct missing or invalid roles in the register."""
    season = Season(spark, folder)
    return styles.classify_roles(season.player_metrics, season.players)


def rating_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quadratic regression of rating on age for each role."""
    season = Season(spark, folder)
    return ageing.fit_age_curves(season.history, season.players)


def match_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches from February on, training on earlier ones."""
    season = Season(spark, folder)
    return forecasts.forecast_outcomes(season.history, season.matches)


def performance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each starter's performance in matches from February on, training on earlier ones."""
    return forecasts.forecast_performances(Season(spark, folder).history)


def best_eleven(spark: SparkSession, folder: str) -> DataFrame:
    """Select each team's strongest 4-4-2 line-up by player ratings and pairwise chemistry."""
    season = Season(spark, folder)
    return selection.select_best_elevens(
        get_latest_ratings(season.history), season.chemistry, season.players
    )


def recommend_signings(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the five external players predicted to build chemistry fastest with each team's squad."""
    season = Season(spark, folder)
    return signings.recommend_signings(season.history, season.players)


def chemistry_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual chemistry gain per match on a 20% holdout of pairs from earlier seasons."""
    season = Season(spark, folder)
    return partnerships.backtest_gains(season.table("past_chemistry"), season.players)
