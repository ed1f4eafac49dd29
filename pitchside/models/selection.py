"""Select each club's strongest eleven, scored as mean rating plus mean chemistry of the 55 pairs.

Each task runs a swap-based local search on one club's short list, so its work is bounded regardless of squad
size. A join then evaluates the remaining squad members against the resulting lineup, and the best improving
candidates form the next short list. The search converges when no swap within the squad improves the score.
"""

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.register import FORMATION, ROLES, slots_for_role, get_profiles
from pitchside.files import materialize
from pitchside.functions.metrics import INITIAL_CHEMISTRY
from pitchside.operators.joins import lookup_join
from pitchside.operators.pairs import join_node_values, symmetrize_pairs
from pitchside.operators.picks import top_per_key

PLAYERS = sum(FORMATION.values())
PAIRS = PLAYERS * (PLAYERS - 1) // 2
SHORT_LIST_PER_ROLE = 16
MIN_GAIN = 1e-12

_CANDIDATE = ["team_id", "player_id", "player_role", "rating"]
_PICKED = "team_id bigint, player_id bigint, player_role string, rating double, merit double, strength double"

# Pickle the UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hill_climb(short_list: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Apply the best swap until convergence. `merit` is a player's marginal contribution to lineup strength."""
    short_list = short_list.sort_values("player_id", ignore_index=True)
    selected, rating, role = (
        short_list[name].to_numpy(copy=True)
        for name in ("picked", "rating", "player_role")
    )
    p1_idx, p2_idx = (
        np.searchsorted(short_list["player_id"], pairs[name]) for name in ("p1", "p2")
    )
    bonus = np.zeros((len(short_list), len(short_list)))
    bonus[p1_idx, p2_idx] = bonus[p2_idx, p1_idx] = pairs["bonus"]
    while True:
        merit = rating / PLAYERS + bonus @ selected
        valid_swaps = np.equal.outer(role, role) & np.outer(~selected, selected)
        gain = np.where(valid_swaps, np.subtract.outer(merit, merit) - bonus, 0)
        swap_in, swap_out = np.unravel_index(gain.argmax(), gain.shape)
        if gain[swap_in, swap_out] <= MIN_GAIN:
            break
        selected[swap_in], selected[swap_out] = True, False
    strength = (
        rating[selected].mean() + INITIAL_CHEMISTRY + selected @ bonus @ selected / 2
    )
    return short_list[_CANDIDATE].assign(merit=merit, strength=strength)[selected]


def _club_pairs(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Return the pairs whose members are both in `players` and belong to the same club."""
    nodes = players.selectExpr("player_id AS node", "team_id")
    pair_teams = join_node_values(pairs.select("p1", "p2", "bonus"), nodes, "team_id")
    return pair_teams.where("team_id1 = team_id2").selectExpr(
        "team_id1 AS team_id", "p1", "p2", "bonus"
    )


def _initial_short_list(squads: DataFrame, per_role: int) -> DataFrame:
    """Build the initial short list for each club that can field an eleven, preselecting the top-rated players."""
    ranked = top_per_key(
        squads, ["team_id", "player_role"], [F.desc("rating"), "player_id"], per_role
    )
    candidates = ranked.select(
        *_CANDIDATE, (F.col("place") <= slots_for_role()).alias("picked")
    )
    complete_teams = (
        candidates.where("picked")
        .groupBy("team_id")
        .count()
        .where(F.col("count") == PLAYERS)
    )
    return candidates.join(complete_teams, "team_id", "left_semi")


def _swap_candidates(
    squads: DataFrame, lineups: DataFrame, pairs: DataFrame, per_role: int
) -> DataFrame:
    """Return the top unselected players per club and role who would improve the lineup, ranked by best swap gain."""
    lineup_pairs = lookup_join(
        symmetrize_pairs(pairs, "player_id", "mate"),
        lineups.selectExpr("player_id AS mate"),
        ["mate"],
    )
    bonuses = lineup_pairs.groupBy("player_id").agg(
        F.sum("bonus").alias("bonuses"),
        F.expr("map_from_entries(collect_list((mate, bonus))) AS bonus_with"),
    )
    starters = lineups.groupBy("team_id").agg(
        F.expr("collect_list((player_id, player_role, merit)) AS holders")
    )
    gain = F.expr(f"""rating / {PLAYERS} + coalesce(bonuses, 0) - array_min(transform(
        filter(holders, holder -> holder.player_role = player_role),
        holder -> holder.merit + coalesce(bonus_with[holder.player_id], 0)))""")
    unselected = squads.join(lineups, "player_id", "left_anti").join(
        bonuses, "player_id", "left"
    )
    scored = lookup_join(unselected, starters, ["team_id"], sizes=squads).withColumn(
        "gain", gain
    )
    # Use twice the local search threshold so rounding error cannot propose a swap that the search would reject.
    improving = scored.where(F.col("gain") > 2 * MIN_GAIN)
    return top_per_key(
        improving, ["team_id", "player_role"], [F.desc("gain"), "player_id"], per_role
    ).select(*_CANDIDATE)


def select_best_elevens(
    ratings: DataFrame,
    chemistry: DataFrame,
    players: DataFrame,
    per_role: int = SHORT_LIST_PER_ROLE,
) -> DataFrame:
    """Select a 4-4-2 per club that no single swap improves and that is at least as strong as its top-rated lineup."""
    rated_players = ratings.where("team_id IS NOT NULL").join(
        get_profiles(players, "player_role"), "player_id"
    )
    squads = materialize(
        rated_players.where(F.col("player_role").isin(*ROLES)).select(*_CANDIDATE)
    )
    bonuses = chemistry.select(
        "p1", "p2", ((F.col("chemistry") - INITIAL_CHEMISTRY) / PAIRS).alias("bonus")
    )
    pairs = materialize(_club_pairs(materialize(bonuses), squads))

    converged_lineups = []
    short_lists = _initial_short_list(squads, per_role)
    while True:
        cogrouped = short_lists.groupBy("team_id").cogroup(
            _club_pairs(pairs, short_lists).groupBy("team_id")
        )
        lineups = materialize(cogrouped.applyInPandas(_hill_climb, _PICKED))
        candidates = materialize(_swap_candidates(squads, lineups, pairs, per_role))
        converged_lineups.append(lineups.join(candidates, "team_id", "left_anti"))
        if candidates.isEmpty():
            break
        starters = lineups.join(candidates, "team_id", "left_semi").selectExpr(
            *_CANDIDATE, "true AS picked"
        )
        short_lists = starters.union(
            candidates.selectExpr(*_CANDIDATE, "false AS picked")
        )

    role_order = F.array_position(F.lit(list(ROLES)), F.col("player_role"))
    slots = top_per_key(
        reduce(DataFrame.union, converged_lineups),
        ["team_id"],
        [role_order, "player_id"],
        PLAYERS,
    )
    return slots.selectExpr(
        "team_id", "place AS slot_no", "player_role", "player_id", "strength"
    )
