"""Live jobs: Structured Streaming queries that update stored tables with exactly-once semantics across restarts."""

from pitchside.streaming import matches, metrics, monitoring, players, ratings, season
from pitchside.streaming.job import LiveJob

JOBS: dict[str, type[LiveJob]] = {
    "season": season.LiveSeason,
    "from-backfill": season.PostBackfillSeason,
    "match-metrics": metrics.MatchMetrics,
    "running-metrics": metrics.RunningMetrics,
    "match-ratings": ratings.MatchRatings,
    "player-profiles": ratings.PlayerProfiles,
    "chemistry": ratings.Chemistry,
    "finalised-matches": matches.FinalisedMatches,
    "team-totals": matches.TeamTotals,
    "match-momentum": matches.MatchMomentum,
    "player-bursts": players.PlayerBursts,
    "foul-alerts": players.FoulAlerts,
    "top-scorers": players.TopScorers,
    "feed-lag": monitoring.FeedLag,
}
