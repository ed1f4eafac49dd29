"""Streaming jobs for ratings, profiles and chemistry. Raw feed lines must arrive in `line_no` order.

A match opens with its first header and closes when the next match opens. Only its events up to that line count.
Jobs update their own tables through hooks, so one job can inherit from several and still read the feed in one pass.
"""

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.career import update_careers, build_initial_careers
from pitchside.analytics.chemistry import (
    PAIR_KEYS,
    compute_chemistry_terms,
    compute_current_chemistry,
)
from pitchside.analytics.counters import MATCH_PLAYER_KEYS, count_flagged_events
from pitchside.analytics.ratings import appearances, rating_history
from pitchside.analytics.sheets import participants
from pitchside.files import materialize
from pitchside.functions.events import COUNTERS
from pitchside.functions.metrics import INITIAL_CHEMISTRY, INITIAL_RATING
from pitchside.jobs.backfill import RATED_PROFILES
from pitchside.jobs.feed import add_first_headers
from pitchside.jobs.monthly import RATINGS
from pitchside.operators.joins import lookup_join
from pitchside.operators.scan import OrderedGroups, previous
from pitchside.operators.skew import estimated_bytes
from pitchside.sources.feed import TYPED_HEADER, parse_header_lines
from pitchside.sources.schemas import build_uniform_ddl
from pitchside.sources.store import Table, Transaction, build_sum_merges
from pitchside.streaming.deliveries import deduplicate_feed_events
from pitchside.streaming.job import LiveJob

MATCH_RATINGS = Table(
    "match_ratings",
    """match_id bigint, player_id bigint, team_id bigint, opened_line bigint, contrib double, player_perf double,
    prev_rating double, rating double, delta double""",
)
# Each write holds chemistry computed from its own matches only, so closing a match never reads existing pairs.
LIVE_CHEMISTRY = Table(
    "chemistry",
    "p1 bigint, p2 bigint, meetings bigint, chemistry double",
    PAIR_KEYS,
    (
        *build_sum_merges("meetings"),
        f"{INITIAL_CHEMISTRY}D + sum(chemistry - {INITIAL_CHEMISTRY}D) AS chemistry",
    ),
)

# A match's counters are read once, when it closes.
_FEED_COUNTERS = Table(
    "feed_counters",
    build_uniform_ddl((*MATCH_PLAYER_KEYS, *COUNTERS), "bigint"),
    MATCH_PLAYER_KEYS,
    build_sum_merges(*COUNTERS),
    ("match_id",),
)
# A player's counters are read once, when the player is first registered.
_PLAYER_COUNTERS = Table(
    "player_counters",
    build_uniform_ddl(("player_id", *COUNTERS), "bigint"),
    ("player_id",),
    build_sum_merges(*COUNTERS),
)
_OPEN_MATCH = Table("open_match", TYPED_HEADER)

# Store progress keys for the open match's header line number and the player register's last seen fingerprint.
_OPEN_MATCH_LINE_KEY = "open_match_line"
_REGISTER_FILES_KEY = "register_files"


class MatchRatings(LiveJob):
    """Appends each player's contribution, performance and rating exactly once, when their match closes."""

    output = MATCH_RATINGS

    def stream(self) -> DataFrame:
        lines = self.inputs.lines()
        return deduplicate_feed_events(lines).unionByName(
            parse_header_lines(lines), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        events = batch.filter("player_id IS NOT NULL").drop(
            "header_no", "kickoff", "teams_data"
        )
        self.on_events(events, txn)

        headers = batch.filter("header_no IS NOT NULL").select(
            "header_no", "match_id", "kickoff", "teams_data"
        )
        new_matches = add_first_headers(txn, headers)
        (last_header_no,) = new_matches.agg(F.max("header_no")).first()
        if last_header_no is None:
            txn.add(_FEED_COUNTERS, count_flagged_events(events, MATCH_PLAYER_KEYS))
            return
        open_matches = new_matches.union(txn.read(_OPEN_MATCH))
        with_closing_line = lookup_join(
            events, _get_closing_lines(open_matches), ["match_id"], "left"
        )
        txn.add(
            _FEED_COUNTERS,
            count_flagged_events(
                with_closing_line.filter("(line_no > closing_line) IS NOT TRUE"),
                MATCH_PLAYER_KEYS,
            ),
        )
        self._close(open_matches.filter(F.col("header_no") < last_header_no), txn)
        txn.replace(
            _OPEN_MATCH, new_matches.filter(F.col("header_no") == last_header_no)
        )
        txn.progress[_OPEN_MATCH_LINE_KEY] = last_header_no

    def end_input(self) -> None:
        """Close the last match."""
        if _OPEN_MATCH_LINE_KEY in self.store.progress:
            with self.store.transaction() as txn:
                del txn.progress[_OPEN_MATCH_LINE_KEY]
                self._close(txn.read(_OPEN_MATCH), txn)
                txn.clear(_OPEN_MATCH)

    def on_events(self, events: DataFrame, txn: Transaction) -> None:
        """Hook called with each batch's new flagged events, whether or not their match is still open."""

    def on_rated(
        self, match_ratings: DataFrame, latest_ratings: DataFrame, txn: Transaction
    ) -> None:
        """Hook called with the ratings for the newly closed matches and the latest rating of each player in them."""

    def _close(self, matches: DataFrame, txn: Transaction) -> None:
        counters = txn.read_matching(_FEED_COUNTERS, matches.select("match_id"))
        performances = materialize(
            appearances(participants(matches), counters, self.players).selectExpr(
                *MATCH_PLAYER_KEYS,
                "team_id",
                "header_no AS opened_line",
                "contrib",
                "player_perf",
            )
        )
        prior_ratings = txn.read_matching(RATINGS, performances.select("player_id"))
        match_ratings = txn.add(
            MATCH_RATINGS, rating_history(performances, ["opened_line"], prior_ratings)
        )
        latest_ratings = match_ratings.groupBy("player_id").agg(
            F.max_by("rating", "opened_line").alias("rating")
        )
        self.on_rated(match_ratings, txn.add(RATINGS, latest_ratings), txn)


def _get_closing_lines(matches: DataFrame) -> DataFrame:
    """Return each match's closing line, which is the line number of the next match's header."""
    header_lines = matches.selectExpr(
        "match_id", "header_no", "~header_no AS backwards"
    )
    latest_first = OrderedGroups.whole(header_lines, ["backwards"])
    return (
        latest_first.scan(closing_line=previous("header_no"))
        .rows()
        .select("match_id", "closing_line")
    )


class PlayerProfiles(MatchRatings):
    """Maintains career statistics and the latest rating for every registered player.

    A newly registered player's profile is created on the next batch or job start and includes all their earlier events.
    """

    output = RATED_PROFILES

    def prepare(self) -> None:
        with self.store.transaction() as txn:
            txn.progress.pop(_REGISTER_FILES_KEY, None)
            self._enrol(txn)

    def on_events(self, events: DataFrame, txn: Transaction) -> None:
        super().on_events(events, txn)
        self._enrol(txn)
        increments = txn.add(
            _PLAYER_COUNTERS, count_flagged_events(events, ["player_id"])
        )
        profiles = txn.read_matching(RATED_PROFILES, increments.select("player_id"))
        txn.add(RATED_PROFILES, update_careers(profiles, increments, how="inner"))

    def on_rated(
        self, match_ratings: DataFrame, latest_ratings: DataFrame, txn: Transaction
    ) -> None:
        super().on_rated(match_ratings, latest_ratings, txn)
        profiles = txn.read_matching(RATED_PROFILES, latest_ratings.select("player_id"))
        txn.add(
            RATED_PROFILES, profiles.drop("rating").join(latest_ratings, "player_id")
        )

    def _enrol(self, txn: Transaction) -> None:
        """Create profiles for newly registered players. Skipped if the register's file names and size are unchanged."""
        players = self.players
        fingerprint = [
            zlib.crc32(" ".join(sorted(players.inputFiles())).encode()),
            estimated_bytes(players),
        ]
        if txn.progress.get(_REGISTER_FILES_KEY) != fingerprint:
            new_players = build_initial_careers(players).join(
                txn.read(RATED_PROFILES), "player_id", "left_anti"
            )
            careers = update_careers(new_players, txn.read(_PLAYER_COUNTERS))
            new_profiles = careers.join(txn.read(RATINGS), "player_id", "left")
            txn.add(RATED_PROFILES, new_profiles.fillna({"rating": INITIAL_RATING}))
            txn.progress[_REGISTER_FILES_KEY] = fingerprint


class Chemistry(MatchRatings):
    """Updates the chemistry of every team-mate and opponent pair in a match when it closes."""

    output = LIVE_CHEMISTRY

    def on_rated(
        self, match_ratings: DataFrame, latest_ratings: DataFrame, txn: Transaction
    ) -> None:
        super().on_rated(match_ratings, latest_ratings, txn)
        merge_chemistry(
            txn, compute_current_chemistry(compute_chemistry_terms(match_ratings))
        )


def merge_chemistry(txn: Transaction, chemistry: DataFrame) -> None:
    """Merge `compute_current_chemistry` output into the live table. It must only cover matches not yet merged."""
    txn.add(
        LIVE_CHEMISTRY,
        chemistry.withColumn("meetings", F.expr("n_together + n_against")),
    )
