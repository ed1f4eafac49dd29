"""Queries for user requests about player pairs and lineups. Popular players cause join key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.chemistry import (
    PAIR_KEYS,
    get_hot_player_meetings,
    compute_chemistry_terms,
    mean_chemistry,
)
from pitchside.analytics.ratings import MATCH_ORDER
from pitchside.analytics.register import player_ids
from pitchside.files import materialize
from pitchside.functions import utc
from pitchside.functions.metrics import (
    INITIAL_CHEMISTRY,
    INITIAL_RATING,
    to_fixed_point,
)
from pitchside.operators.graph import orient_by_degree
from pitchside.operators.joins import SaltedFacts, lookup_join
from pitchside.operators.scan import (
    LastValue,
    OrderedGroups,
    RunningSum,
    as_of_join,
    previous,
)

# Up to this size, enumerating a lineup's pairs is cheaper than traversing its players' edges in the chemistry graph.
MAX_SHORT_LINEUP_SIZE = 100
SCORING_PERIOD = 14 * utc.DAY

_REQUEST_ORDER = ("asked_at", "request_id")
_REQUEST_PAIR_EXPRS = (
    "least(player_a, player_b) AS p1",
    "greatest(player_a, player_b) AS p2",
)
_MEMBERS_EXPR = "sort_array(array_distinct(array_compact(player_ids)))"


def lookup_pairs(
    requests: DataFrame, chemistry: DataFrame, players: DataFrame
) -> DataFrame:
    """Look up the current chemistry for each request, with status 'met', 'never_met' or 'invalid'."""
    request_pairs = requests.selectExpr(
        "request_id", "player_a", "player_b", *_REQUEST_PAIR_EXPRS
    )
    joined = lookup_join(
        request_pairs, chemistry.select(*PAIR_KEYS, "chemistry"), PAIR_KEYS, "left"
    )
    for side in ("a", "b"):
        registered_ids = player_ids(players).selectExpr(
            f"player_id AS player_{side}", f"true AS known_{side}"
        )
        joined = lookup_join(
            joined, registered_ids, [f"player_{side}"], "left", sizes=request_pairs
        )
    is_valid = "known_a AND known_b AND player_a != player_b"
    return joined.selectExpr(
        "request_id",
        "player_a",
        "player_b",
        f"IF({is_valid}, IF(chemistry IS NULL, 'never_met', 'met'), 'invalid') AS status",
        f"IF({is_valid}, coalesce(chemistry, {INITIAL_CHEMISTRY}D), NULL) AS chemistry",
    )


def _get_ratings_as_of_request(
    requests: DataFrame, history: DataFrame, players: DataFrame
) -> DataFrame:
    # Initial ratings have a null timestamp, so they sort first. Unregistered players get no initial rating.
    initial_ratings = player_ids(players).withColumn("rating", F.lit(INITIAL_RATING))
    facts = history.select("player_id", *MATCH_ORDER, "rating").unionByName(
        initial_ratings, allowMissingColumns=True
    )
    probes = requests.selectExpr(
        *_REQUEST_ORDER, "stack(2, 'a', player_a, 'b', player_b) AS (side, player_id)"
    )
    ratings = as_of_join(
        probes,
        facts,
        ["player_id"],
        _REQUEST_ORDER,
        MATCH_ORDER,
        stood=LastValue("rating"),
    )
    return ratings.groupBy("request_id").agg(
        *[
            F.expr(f"max(stood) FILTER (WHERE side = '{side}') AS rating_{side}")
            for side in ("a", "b")
        ]
    )


def pair_lookup_as_of(
    requests: DataFrame, history: DataFrame, players: DataFrame
) -> DataFrame:
    """Look up both ratings and the chemistry as of each request, using only matches that kicked off before it."""
    terms = compute_chemistry_terms(history, "kickoff").selectExpr(
        *PAIR_KEYS, "kickoff1 AS kickoff", "match_id", "term"
    )
    probes = requests.selectExpr(*_REQUEST_ORDER, *_REQUEST_PAIR_EXPRS)
    running_sums = {
        "meetings": RunningSum("int(term IS NOT NULL)"),
        "change": RunningSum("term"),
    }
    pair_totals = as_of_join(
        probes,
        terms,
        PAIR_KEYS,
        _REQUEST_ORDER,
        MATCH_ORDER,
        get_hot_player_meetings(history),
        **running_sums,
    )
    is_valid = "rating_a IS NOT NULL AND rating_b IS NOT NULL AND p1 != p2"
    return (
        _get_ratings_as_of_request(requests, history, players)
        .join(pair_totals, "request_id")
        .selectExpr(
            "request_id",
            "rating_a",
            "rating_b",
            f"IF({is_valid}, meetings, NULL) AS meetings",
            f"IF({is_valid}, {INITIAL_CHEMISTRY}D + change, NULL) AS chemistry",
        )
    )


def _join_short_lineup_chemistry(lineups: DataFrame, chemistry: DataFrame) -> DataFrame:
    pairs = lineups.selectExpr("*", "posexplode(members) AS (position, p1)").selectExpr(
        "request_id", "p1", "explode(slice(members, position + 2, size(members))) AS p2"
    )
    # Force a sort-merge join: Spark estimates the exploded pairs at the size of the lineups and might broadcast them.
    return (
        SaltedFacts(pairs, PAIR_KEYS)
        .join(chemistry, strategy="merge")
        .select("request_id", "chemistry")
    )


def _join_long_lineup_chemistry(lineups: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Traverse each member's edges to higher-degree players, keeping those that end within the same lineup."""
    members = materialize(lineups.selectExpr("request_id", "explode(members) AS tail"))
    out_edges = lookup_join(
        members, orient_by_degree(chemistry).drop("head_rank"), ["tail"]
    )
    lineup_edges = lookup_join(
        out_edges,
        members.withColumnRenamed("tail", "head"),
        ["request_id", "head"],
        "left_semi",
    )
    return lineup_edges.select("request_id", "chemistry")


def lineup_strength(
    requests: DataFrame,
    ratings: DataFrame,
    chemistry: DataFrame,
    size_threshold: int = MAX_SHORT_LINEUP_SIZE,
) -> DataFrame:
    """Compute the mean current rating and mean pairwise chemistry of each lineup's registered players."""
    lineups = requests.selectExpr("request_id", f"{_MEMBERS_EXPR} AS members")
    # Materialize the inputs so that their upstream sorts and aggregations do not share task memory with the joins.
    ratings = materialize(ratings.select("player_id", "rating"))
    chemistry = materialize(chemistry.select(*PAIR_KEYS, "chemistry"))
    long_lineups = lineups.filter(F.size("members") > size_threshold)
    if long_lineups.isEmpty():
        pair_chemistry = _join_short_lineup_chemistry(lineups, chemistry)
    else:
        pair_chemistry = _join_short_lineup_chemistry(
            lineups.filter(F.size("members") <= size_threshold), chemistry
        ).union(_join_long_lineup_chemistry(long_lineups, chemistry))
    members = lineups.selectExpr("request_id", "explode_outer(members) AS player_id")
    member_ratings = lookup_join(members, ratings, ["player_id"], "left").drop(
        "player_id"
    )
    return (
        member_ratings.unionByName(pair_chemistry, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.count("rating").alias("n_players"),
            F.count("chemistry").alias("pairs_met"),
            F.avg("rating").alias("mean_rating"),
            mean_chemistry(
                f"sum(chemistry - {INITIAL_CHEMISTRY}D)", "count(rating)"
            ).alias("mean_chemistry"),
        )
    )


def compute_lineup_points(requests: DataFrame, performances: DataFrame) -> DataFrame:
    """Sum each lineup's performances over the two weeks after its request, and rank it within the request week.

    A player's points are their running total at the end of the period minus their running total at the start.
    """
    probes = (
        requests.withColumn("week_start", utc.week_start("asked_at"))
        .withColumn("ends_at", utc.add_seconds("asked_at", SCORING_PERIOD))
        .selectExpr("*", f"explode_outer({_MEMBERS_EXPR}) AS player_id")
        .selectExpr(
            "request_id",
            "week_start",
            "player_id",
            "stack(2, asked_at, false, ends_at, true) AS (at, is_end)",
        )
    )
    facts = performances.select(
        "player_id", *MATCH_ORDER, to_fixed_point("player_perf").alias("scored")
    )
    running_sums = {
        "games": RunningSum("int(scored IS NOT NULL)"),
        "total": RunningSum("scored"),
    }
    lineup_points = materialize(
        as_of_join(
            probes,
            facts,
            ["player_id"],
            ("at", "request_id"),
            MATCH_ORDER,
            **running_sums,
        )
        .groupBy("request_id", "week_start")
        .agg(
            F.expr("sum(IF(is_end, games, -games)) AS n_appearances"),
            F.expr("double(sum(IF(is_end, total, -total))) AS points"),
        )
        .withColumn("shortfall", F.round(-F.col("points"), 8))
    )
    ranked = (
        OrderedGroups.of(lineup_points, ["week_start"], ["shortfall", "request_id"])
        .scan(position=RunningSum("1"), shortfall_above=previous("shortfall"))
        .scan(place=LastValue("IF(shortfall <=> shortfall_above, NULL, position)"))
    )
    return ranked.rows().select(
        "request_id", "week_start", "n_appearances", "points", "place"
    )
