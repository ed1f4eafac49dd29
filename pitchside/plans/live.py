"""Queries that run a streaming job to completion, reading a stored season's tables as streams.

Tables and checkpoints are written to a new folder under the shared checkpoint folder. To run a job
continuously or resume one, build it from `pitchside.streaming` with your own folder.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchside.files import new_scratch_path
from pitchside.sources.schemas import CAREER_STAT_COLUMNS
from pitchside.streaming import matches, metrics, monitoring, players, ratings, season
from pitchside.streaming.inputs import LiveInput
from pitchside.streaming.job import LiveJob


def _run_to_completion(
    spark: SparkSession, folder: str, job: type[LiveJob]
) -> DataFrame:
    return job(
        LiveInput(spark, folder), new_scratch_path(spark, job.output.name)
    ).complete()


def stream_match_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return counters and ratios per player and match, updated incrementally from the raw feed."""
    return _run_to_completion(spark, folder, metrics.MatchMetrics)


def stream_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running ratio emitted after each pass, duel and free kick in the raw feed."""
    return _run_to_completion(spark, folder, metrics.RunningMetrics)


def stream_match_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scores and ratings for each match in the raw feed, emitted when the next match starts."""
    return _run_to_completion(spark, folder, ratings.MatchRatings).drop("delta")


def stream_player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's career stats and latest rating, updated incrementally from the raw feed."""
    profiles = _run_to_completion(spark, folder, ratings.PlayerProfiles)
    return profiles.select("player_id", "player_name", *CAREER_STAT_COLUMNS, "rating")


def stream_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chemistry of each player pair that shared a match in the raw feed, updated per match."""
    return _run_to_completion(spark, folder, ratings.Chemistry)


def stream_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return a per-player summary of metrics, ratings, profiles and chemistry from one pass over the raw feed."""
    return _run_to_completion(spark, folder, season.LiveSeason)


def stream_from_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's rating, career stats and chemistry after applying the raw feed to a backfilled season."""
    return _run_to_completion(spark, folder, season.PostBackfillSeason)


def stream_finalised_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's final ratios, emitted three hours after kickoff from the events received by then."""
    return _run_to_completion(spark, folder, matches.FinalisedMatches)


def stream_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per team and match, updated incrementally from separate event and header streams."""
    return _run_to_completion(spark, folder, matches.TeamTotals)


def stream_match_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's tempo over ten-minute sliding windows with a five-minute slide."""
    return _run_to_completion(spark, folder, matches.MatchMomentum)


def stream_player_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-player session windows (two-minute gap) that contain at least three events."""
    return _run_to_completion(spark, folder, players.PlayerBursts)


def stream_foul_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts raised for third fouls and own goals."""
    return _run_to_completion(spark, folder, players.FoulAlerts)


def stream_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard of the season's top 20 scorers."""
    return _run_to_completion(spark, folder, players.TopScorers)


def stream_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event feed's volume, duplicates and lag for each minute in which events arrived."""
    return _run_to_completion(spark, folder, monitoring.FeedLag)
