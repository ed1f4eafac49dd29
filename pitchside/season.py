"""Access to a stored season's source tables and the derived tables that most queries depend on."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import chemistry, counters, ratings, sheets
from pitchside.files import materialize
from pitchside.sources.tables import read_table


class Season:
    """The tables in one season folder. Derived DataFrames are built lazily on first access and then reused."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a source table by name."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def events(self) -> DataFrame:
        """Raw match events, including duplicate deliveries."""
        return self.table("match_events")

    @cached_property
    def headers(self) -> DataFrame:
        """Raw match headers, including revisions."""
        return self.table("match_headers")

    @cached_property
    def players(self) -> DataFrame:
        """Raw player register records."""
        return self.table("players")

    @cached_property
    def teams(self) -> DataFrame:
        """Raw team register records."""
        return self.table("teams")

    @cached_property
    def matches(self) -> DataFrame:
        """The first header of each match."""
        return sheets.get_first_headers(self.headers)

    @cached_property
    def participants(self) -> DataFrame:
        """The players who appeared in each match."""
        return sheets.participants(self.matches)

    @cached_property
    def counters(self) -> DataFrame:
        """Event counters per match and registered player."""
        return counters.match_counters(self.events, self.players)

    @cached_property
    def player_metrics(self) -> DataFrame:
        """Season-level ratios and action shares per player."""
        return counters.compute_season_metrics(self.events, self.players)

    @cached_property
    def appearances(self) -> DataFrame:
        """Registered participants with their counters and scores."""
        event_counts = counters.count_events(self.events, counters.MATCH_PLAYER_KEYS)
        return ratings.appearances(self.participants, event_counts, self.players)

    @cached_property
    def performances(self) -> DataFrame:
        """The columns needed for ratings, materialized so that downstream queries do not rescan the events."""
        columns = (
            "match_id",
            "player_id",
            "team_id",
            "kickoff",
            "started",
            "player_perf",
        )
        return materialize(self.appearances.select(*columns))

    @cached_property
    def history(self) -> DataFrame:
        """Each player's rating before and after every match."""
        return ratings.rating_history(self.performances)

    @cached_property
    def ratings(self) -> DataFrame:
        """Each registered player's latest rating and team."""
        return ratings.get_current_ratings(self.history, self.players)

    @cached_property
    def chemistry(self) -> DataFrame:
        """The current chemistry of each player pair that has shared a match."""
        return chemistry.compute_current_chemistry(
            chemistry.compute_chemistry_terms(self.history)
        )
