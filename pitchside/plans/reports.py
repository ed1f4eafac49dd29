"""Player reports, team reports and approximate dashboard metrics for a stored season."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import estimates, player_reports, team_reports
from pitchside.analytics.ratings import get_latest_ratings
from pitchside.season import Season


def role_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated players per role among those with at least five matches."""
    season = Season(spark, folder)
    return player_reports.build_role_leaderboard(
        get_latest_ratings(season.history), season.players, season.teams
    )


def team_of_the_week(spark: SparkSession, folder: str) -> DataFrame:
    """Select each week's best-performing 4-4-2 line-up across all leagues."""
    season = Season(spark, folder)
    return player_reports.team_of_the_week(season.appearances, season.players)


def player_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's rolling five-match and 30-day form and streak of rating increases after every match."""
    return player_reports.compute_player_form(Season(spark, folder).history)


def per90_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's minutes played, and goals, shots, key passes and fouls per 90 minutes."""
    return player_reports.compute_per90_rates(Season(spark, folder).appearances)


def player_team_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's team spells, derived from team sheets, with start and end ratings."""
    return player_reports.compute_team_spells(Season(spark, folder).history)


def metric_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of efficiency, goal and discipline metrics by role, foot and birth area, with all subtotals."""
    season = Season(spark, folder)
    return player_reports.build_metric_cube(season.counters, season.players)


def team_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per team and match with ratios, goals, fouls, mean performance and best player."""
    season = Season(spark, folder)
    return team_reports.build_team_match_report(season.appearances, season.teams)


def substitution_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a team's passing and shooting in the 15 minutes before and after each of its substitutions."""
    season = Season(spark, folder)
    return team_reports.substitution_impact(
        season.events, season.matches, season.players
    )


def approx_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active players per week and event code, both weekly and season-to-date."""
    return estimates.active_players(Season(spark, folder).events)


def approx_performance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match performance quantiles per month and role."""
    season = Season(spark, folder)
    return estimates.estimate_performance_quantiles(season.appearances, season.players)


def approx_rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each player's rating percentile, overall and within their role."""
    season = Season(spark, folder)
    return estimates.estimate_rating_percentiles(
        get_latest_ratings(season.history), season.players
    )


def approx_frequent_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three-event sequences that account for at least 0.1% of all such sequences."""
    return estimates.find_frequent_sequences(Season(spark, folder).events)
