"""Player reports: leaderboards, form, per-90 rates, club spells and breakdowns by profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.ratings import MIN_REGULAR_MATCHES
from pitchside.analytics.register import (
    FORMATION,
    ROLES,
    slots_for_role,
    get_profiles,
    get_team_names,
    with_profile,
)
from pitchside.files import materialize
from pitchside.functions import utc
from pitchside.functions.events import sum_aggregates
from pitchside.functions.metrics import (
    MATCH_MINUTES,
    descending_score_order,
    efficiencies,
    to_fixed_point,
)
from pitchside.operators.picks import top_per_key
from pitchside.operators.scan import LastValue, OrderedGroups, RunningSum, previous

FORM_MATCHES = 5
FORM_PERIOD = 30 * utc.DAY


def build_role_leaderboard(
    ratings: DataFrame, players: DataFrame, teams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` regular players by rating for each role, with their clubs."""
    profiles = get_profiles(players, "player_role", "player_name").filter(
        F.col("player_role").isin(*ROLES)
    )
    eligible = ratings.filter(F.col("n_matches") >= MIN_REGULAR_MATCHES).join(
        profiles, "player_id"
    )
    leaders = top_per_key(
        eligible, ["player_role"], descending_score_order("rating", "player_id"), top_n
    )
    return leaders.join(get_team_names(teams), "team_id", "left").select(
        "player_role",
        "place",
        "player_id",
        "player_name",
        "team_name",
        "n_matches",
        "rating",
    )


def team_of_the_week(performances: DataFrame, players: DataFrame) -> DataFrame:
    """Select each week's best 4-4-2 lineup by mean performance."""
    weekly_stats = performances.groupBy(
        utc.week_start("kickoff").alias("week_start"), "player_id"
    ).agg(F.count("*").alias("n_matches"), F.avg("player_perf").alias("mean_perf"))
    role_slots = slots_for_role()
    eligible = weekly_stats.join(
        get_profiles(players, "player_role").filter(role_slots.isNotNull()), "player_id"
    )
    sort_order = descending_score_order("mean_perf", "player_id")
    top_players = top_per_key(
        eligible, ["week_start", "player_role"], sort_order, max(FORMATION.values())
    )
    return top_players.filter(F.col("place") <= role_slots).select(
        "week_start", "player_role", "place", "player_id", "n_matches", "mean_perf"
    )


def compute_recent_form(history: DataFrame) -> DataFrame:
    """Compute the rolling mean performance over the current and previous four matches, per `player_id` and `match_no`."""
    window_rows = history.selectExpr(
        "player_id",
        "player_perf",
        "match_no AS played_no",
        f"explode(sequence(match_no, match_no + {FORM_MATCHES - 1})) AS match_no",
    )
    rolling_means = window_rows.groupBy("player_id", "match_no").agg(
        F.avg("player_perf").alias("form_5"), F.max("played_no").alias("last_played")
    )
    return rolling_means.filter("last_played = match_no").drop("last_played")


def compute_player_form(history: DataFrame) -> DataFrame:
    """Compute five-match and 30-day rolling mean performance, and the streak of rating increases, after each match.

    The 30-day sliding window is a running sum that adds each match at kickoff and subtracts it 30 days later.
    """
    performances = history.withColumns(
        {
            "scored": to_fixed_point("player_perf"),
            "expiry": utc.add_seconds("kickoff", FORM_PERIOD),
        }
    )
    timeline = performances.selectExpr(
        "player_id",
        "match_id",
        "match_no",
        "delta",
        "stack(2, kickoff, false, 1, scored, expiry, true, -1, -scored) AS (at, leaves, matches, scored)",
    )
    running_totals = OrderedGroups.of(
        timeline, ["player_id"], ["at", "leaves", "match_no"]
    ).scan(
        matches_30d=RunningSum("matches"),
        scored_30d=RunningSum("scored"),
        last_without_rise=LastValue("IF(NOT leaves AND delta >= 0, match_no, NULL)"),
    )
    return (
        running_totals.rows()
        .filter("NOT leaves")
        .join(compute_recent_form(history), ["player_id", "match_no"])
        .selectExpr(
            "match_id",
            "player_id",
            "form_5",
            "matches_30d",
            "double(scored_30d) / matches_30d AS form_30d",
            "match_no - coalesce(last_without_rise, 0) AS rising_streak",
        )
    )


def compute_per90_rates(appearances: DataFrame) -> DataFrame:
    """Compute each player's minutes played, and their goals, shots, key passes and fouls per 90 minutes."""

    def clamp_minute(minute_expr: str) -> str:
        return f"least(greatest({minute_expr}, 0), {MATCH_MINUTES})"

    minute_on = clamp_minute("IF(started, 0, minute_on)")
    minute_off = clamp_minute(f"coalesce(minute_off, {MATCH_MINUTES})")
    minutes = F.expr(f"sum(greatest({minute_off} - {minute_on}, 0))")
    count_exprs = {
        "goals_90": "sot_goal + pen_goals",
        "shots_90": "total_shots",
        "key_passes_90": "kp",
        "fouls_90": "mfoul",
    }
    rates = [
        F.try_divide(F.sum(F.expr(expr)) * MATCH_MINUTES, minutes).alias(name)
        for name, expr in count_exprs.items()
    ]
    return (
        appearances.filter("started OR minute_on IS NOT NULL")
        .groupBy("player_id")
        .agg(F.count("*").alias("n_matches"), minutes.alias("minutes_played"), *rates)
    )


def compute_team_spells(history: DataFrame) -> DataFrame:
    """Group each player's consecutive matches for one club into spells, with the start and end rating of each."""
    with_spell_no = (
        OrderedGroups.of(history, ["player_id"], ["match_no"])
        .scan(previous_team=previous("team_id"))
        .scan(spell_no=RunningSum("int(NOT (previous_team <=> team_id))"))
        .rows()
    )
    # Duplicate each spell's first match into the previous spell to supply its `next_kickoff`.
    spell_rows = with_spell_no.selectExpr(
        "*",
        "explode(IF(previous_team != team_id, array(false, true), array(false))) AS succeeds",
    ).withColumn("spell_no", F.expr("spell_no - int(succeeds)"))
    return spell_rows.groupBy("player_id", "spell_no").agg(
        F.expr("min(team_id) FILTER (WHERE NOT succeeds) AS team_id"),
        F.expr("min(kickoff) AS first_kickoff"),
        F.expr("max(kickoff) FILTER (WHERE NOT succeeds) AS last_kickoff"),
        F.expr("max(kickoff) FILTER (WHERE succeeds) AS next_kickoff"),
        F.expr("count_if(NOT succeeds) AS n_matches"),
        F.expr("min_by(prev_rating, match_no) AS rating_in"),
        F.expr("max_by(rating, match_no) FILTER (WHERE NOT succeeds) AS rating_out"),
    )


def build_metric_cube(counters: DataFrame, players: DataFrame) -> DataFrame:
    """Build a cube of ratios, goals and fouls by role, foot and birth area, including all subtotals.

    The wide sums are pre-aggregated per player before cubing; only the narrow match counts use match-level rows.
    """
    dimensions = ("player_role", "foot", "birth_area")
    measures = (
        "np",
        "kp",
        "anp",
        "akp",
        "dwc",
        "dnc",
        "total_duels",
        "sot_goal",
        "pen_goals",
        "mfoul",
        "own_goals",
    )
    player_matches = with_profile(
        materialize(counters.select("match_id", "player_id", *measures)),
        players,
        *dimensions,
    )
    grouping_id = F.grouping_id().cast("int").alias("level_code")
    per_player = player_matches.groupBy("player_id", *dimensions).agg(
        *sum_aggregates(*measures)
    )
    totals = per_player.cube(*dimensions).agg(
        grouping_id, F.count("*").alias("n_players"), *sum_aggregates(*measures)
    )
    match_counts = player_matches.cube(*dimensions).agg(
        grouping_id, F.count_distinct("match_id").alias("n_matches")
    )
    return (
        totals.unionByName(match_counts, allowMissingColumns=True)
        .groupBy("level_code", *dimensions)
        .agg(*sum_aggregates("n_players", "n_matches", *measures))
        .select(
            "level_code",
            *dimensions,
            "n_players",
            "n_matches",
            F.expr("sot_goal + pen_goals AS goals"),
            F.expr("mfoul AS fouls"),
            "own_goals",
            *efficiencies("pass_acc", "duel_eff"),
        )
    )
