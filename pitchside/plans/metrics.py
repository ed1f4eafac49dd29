"""Queries for a stored season's counters and efficiency ratios at match, career and event level."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import career, counters, running
from pitchside.functions.metrics import efficiencies
from pitchside.season import Season


def _load_match_counters(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    season = Season(spark, folder)
    return counters.match_counters(season.events, season.players, names)


def match_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count passes, duels, free kicks, shots, fouls and own goals per player and match."""
    return Season(spark, folder).counters


def pass_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return pass counts and accuracy per player and match, with key passes weighted double."""
    passes = _load_match_counters(spark, folder, "np", "kp", "anp", "akp")
    return passes.select("*", *efficiencies("pass_acc"))


def duel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return won, neutral and lost duel counts and duel efficiency per player and match."""
    duels = _load_match_counters(spark, folder, "dwc", "dnc", "dlc", "total_duels")
    return duels.select("*", *efficiencies("duel_eff"))


def free_kick_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return free-kick and penalty counts and free-kick efficiency per player and match."""
    kicks = _load_match_counters(
        spark, folder, "eff_k", "penalty", "pen_goals", "total_kicks"
    )
    return kicks.select("*", *efficiencies("fkick_eff"))


def shot_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return shot and goal counts and shot efficiency per player and match."""
    shots = _load_match_counters(
        spark, folder, "total_shots", "shots_on_target", "sot_goal"
    )
    return shots.select("*", *efficiencies("shots_eff"))


def fouls_own_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Count fouls and own goals per player and match; both reduce the performance score."""
    return _load_match_counters(spark, folder, "mfoul", "own_goals")


def career_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's career counts and ratios from the register's initial totals plus the season's events."""
    season = Season(spark, folder)
    return career.career_totals(season.events, season.players)


def player_season_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's four season-level efficiency ratios and share of actions by type."""
    return Season(spark, folder).player_metrics


def running_pass_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player's cumulative career pass accuracy after each pass."""
    season = Season(spark, folder)
    return running.running_pass_accuracy(season.events, season.players)


def running_duel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player's cumulative in-match duel efficiency after each duel."""
    season = Season(spark, folder)
    return running.running_duel_efficiency(season.events, season.players)


def running_free_kick_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player's cumulative in-match free-kick efficiency after each free kick."""
    season = Season(spark, folder)
    return running.compute_running_free_kick_efficiency(season.events, season.players)


def running_shot_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player's cumulative in-match shot efficiency after each shot."""
    season = Season(spark, folder)
    return running.compute_running_shot_efficiency(season.events, season.players)
