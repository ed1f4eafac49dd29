"""Modularity-based community detection on a weighted edge list (`p1`, `p2`, `weight`).

As in the Louvain method, nodes move to the community with the highest modularity gain until convergence. Communities
are then merged by moving them in the same way. The two phases alternate until neither improves modularity.

Nodes move in parallel, so moves can conflict. A sweep is accepted only if it increases modularity, and fewer nodes
move after a rejected sweep. The single best move always succeeds.

Because there are many sweeps, they avoid broadcasting the full node table: only moving nodes are joined to the edges.
"""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.components import with_components
from pitchside.operators.graph import weighted_degrees
from pitchside.operators.joins import SaltedFacts, lookup_join
from pitchside.operators.pairs import join_node_values, symmetrize_pairs
from pitchside.operators.skew import fits_broadcast

# Modularity gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-9


class _Sweep(NamedTuple):
    """Community assignments with each node's best `target`, modularity up to a constant, and total expected gain."""

    members: DataFrame
    ties: DataFrame
    quality: float
    promised: float
    n_movers: int
    best_mover: int


def _salted_shuffle_join(
    facts: DataFrame, dimension: DataFrame, key: str, sizes: DataFrame | None = None
) -> DataFrame:
    return SaltedFacts(facts, [key], sizes).join(dimension, strategy="shuffle_hash")


def _sum_community_weights(weights: DataFrame) -> DataFrame:
    totals = weights.groupBy("node", "label").agg(
        F.sum("tie").alias("tie"), F.sum("links").alias("links")
    )
    return materialize(totals.filter("links > 0"))


def _community_weights(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate edge weight (`tie`) and count (`links`) by `node` and `label`. Membership is a zero-weight edge."""
    arcs = symmetrize_pairs(edges, "node", "other")
    labelled_arcs = _salted_shuffle_join(
        arcs, members.selectExpr("node AS other", "label"), "other"
    )
    self_loops = members.selectExpr("node", "label", "0D AS tie", "1 AS links")
    return _sum_community_weights(
        self_loops.union(labelled_arcs.selectExpr("node", "label", "weight", "1"))
    )


def _update_community_weights(
    edges: DataFrame, weights: DataFrame, moves: DataFrame
) -> DataFrame:
    """Incrementally update node-to-community weights for nodes moving from `label` to `target`."""
    moves = moves.selectExpr("node AS other", "label AS home", "target")
    # Until it is materialized, `moves` is estimated to have as many rows as the full membership table.
    moves = moves if fits_broadcast(moves) else materialize(moves)
    arcs = symmetrize_pairs(edges, "node", "other")
    affected_arcs = lookup_join(arcs, moves, ["other"]).select(
        "node", "weight", "home", "target"
    )
    updates = affected_arcs.union(moves.selectExpr("other", "0D", "home", "target"))
    deltas = updates.selectExpr(
        "node", "weight", "stack(2, home, -1, target, 1) AS (label, links)"
    )
    return _sum_community_weights(
        weights.union(deltas.selectExpr("node", "label", "links * weight", "links"))
    )


def _evaluate_moves(
    weights: DataFrame, members: DataFrame, total_weight: float
) -> _Sweep:
    """Score every adjacent community for each node in `members` (`node`, `volume`, `label`)."""
    volumes = members.groupBy("label").agg(F.sum("volume").alias("label_volume"))
    assignments = members.withColumnRenamed("label", "home")
    score = f"tie - volume * (label_volume - IF(label = home, volume, 0)) / {2 * total_weight!r}D AS worth"
    scored = _salted_shuffle_join(
        _salted_shuffle_join(weights, volumes, "label"), assignments, "node", weights
    ).selectExpr("*", score)
    best_moves = scored.groupBy("node", "volume", "home").agg(
        F.expr("max_by(label, (round(worth, 9), label = home, label)) AS target"),
        F.expr("max(worth) FILTER (WHERE label = home) AS at_home"),
        F.expr("round(max(worth) - max(worth) FILTER (WHERE label = home), 9) AS gain"),
    )
    best_moves = materialize(best_moves.withColumnRenamed("home", "label"))
    totals = best_moves.selectExpr(
        f"sum(at_home) / {2 * total_weight!r}D",
        f"sum(gain) / {total_weight!r}D",
        "count_if(target != label)",
        "max_by(node, (gain, node))",
    )
    return _Sweep(best_moves, weights, *totals.first())


def _run_local_moves(
    edges: DataFrame, members: DataFrame, total_weight: float, steps: Iterator[int]
) -> DataFrame | None:
    """Run the local moving phase and return the new assignments, or None if no sweep was accepted."""
    initial = best = _evaluate_moves(
        _community_weights(edges, members), members, total_weight
    )
    sample_modulus = 1
    while (
        best.promised > _MIN_GAIN
        and sample_modulus <= 64 * best.n_movers
        and (step := next(steps, None)) is not None
    ):
        should_move = f"pmod(xxhash64({step}, node), {sample_modulus}) = 0 OR node = {best.best_mover}L"
        reassigned = best.members.selectExpr(
            "node", "volume", f"IF({should_move}, target, label) AS label"
        )
        moves = best.members.filter(f"({should_move}) AND NOT target <=> label")
        candidate = _evaluate_moves(
            _update_community_weights(edges, best.ties, moves), reassigned, total_weight
        )
        if candidate.quality > best.quality + _MIN_GAIN / 1000:
            best = candidate
            sample_modulus = max(1, sample_modulus // 2)
        else:
            sample_modulus *= 2
    return None if best is initial else best.members.select("node", "volume", "label")


def _merge_communities(
    edges: DataFrame, members: DataFrame, total_weight: float, steps: Iterator[int]
) -> DataFrame | None:
    """Run local moves on the aggregated community graph. Return the new assignments, or None if nothing merged."""
    cut_edges = join_node_values(edges, members, "label").filter("label1 != label2")
    endpoints = F.least("label1", "label2").alias("p1"), F.greatest(
        "label1", "label2"
    ).alias("p2")
    community_edges = materialize(
        cut_edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
    )
    communities = materialize(
        members.groupBy("label").agg(F.sum("volume").alias("volume"))
    )
    merged = _run_local_moves(
        community_edges,
        communities.withColumn("node", F.col("label")),
        total_weight,
        steps,
    )
    if merged is None:
        return None
    relabelled = lookup_join(
        members, merged.selectExpr("node AS label", "label AS merged"), ["label"]
    )
    return materialize(relabelled.selectExpr("node", "volume", "merged AS label"))


def refine_communities(
    edges: DataFrame, labels: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Refine the communities (`node`, `label`) of a weighted graph and return each node's `component` and `size`.

    Runs until no node move or merge improves modularity, or for at most `max_steps` sweeps. Splitting a community
    into its connected components never lowers modularity, so the result is at least as good as the input.
    """
    members = materialize(
        weighted_degrees(edges).join(labels, "node").select("node", "volume", "label")
    )
    total_weight = edges.agg(F.sum("weight")).first()[0]
    steps = islice(count(), max_steps)
    while total_weight:
        refined = _run_local_moves(edges, members, total_weight, steps)
        members = members if refined is None else refined
        merged = _merge_communities(edges, members, total_weight, steps)
        if merged is None:
            break
        members = merged
    internal_edges = materialize(
        join_node_values(edges, members, "label").filter("label1 = label2")
    )
    return with_components(members.select("node"), internal_edges)
