"""Algorithms on undirected graphs represented as edge lists (`p1`, `p2`, ...).

Edge-to-node joins are salted or broadcast, and per-node sums use map-side aggregation, so high-degree nodes
do not cause skew. Iterative algorithms checkpoint their state to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.joins import SaltedFacts, lookup_join
from pitchside.operators.pairs import join_node_values, symmetrize_pairs, pairs_within

STEPS_PER_CHECKPOINT = 5


def orient_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge from its lower-degree endpoint (`tail`) to the other endpoint (`head`).

    For m edges, this bounds the out-degree by sqrt(2m). `head_rank` is the head's (degree, node) sort key.
    """
    degrees = (
        symmetrize_pairs(edges.select("p1", "p2"), "node", "other")
        .groupBy("node")
        .count()
    )
    return join_node_values(edges, degrees, "count").selectExpr(
        "least((count1 AS degree, p1 AS node), (count2 AS degree, p2 AS node)).node AS tail",
        "greatest((count1 AS degree, p1 AS node), (count2 AS degree, p2 AS node)) AS head_rank",
        "head_rank.node AS head",
        *[name for name in edges.columns if name not in ("p1", "p2")],
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Return one row per triangle in `edges` (`p1`, `p2`, `weight`), with its sorted `nodes` and three `weights`."""
    arcs = materialize(orient_by_degree(edges))
    wedges = pairs_within(arcs, "tail", "head_rank", "weight").selectExpr(
        "tail AS a", "p1.node AS b", "p2.node AS c", "weight1 AS ab", "weight2 AS ac"
    )
    closed_wedges = lookup_join(
        wedges, arcs.selectExpr("tail AS b", "head AS c", "weight AS bc"), ["b", "c"]
    )
    return closed_wedges.selectExpr(
        "sort_array(array(a, b, c)) AS nodes", "array(ab, ac, bc) AS weights"
    )


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Compute the `degree` and weighted degree (`volume`) of each node in `edges` (`p1`, `p2`, `weight`)."""
    arcs = symmetrize_pairs(edges, "node", "other")
    return arcs.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("volume")
    )


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return each node's degrees and PageRank `score` after `steps` iterations from a uniform distribution."""
    nodes = materialize(weighted_degrees(edges))
    initial_score = 1 / max(nodes.count(), 1)
    arcs = lookup_join(symmetrize_pairs(edges, "node", "other"), nodes, ["node"])
    transitions = SaltedFacts(
        materialize(arcs.selectExpr("node", "other", "weight / volume AS share")),
        ["node"],
    )
    new_score = F.expr(
        f"{(1 - damping) * initial_score!r}D + {damping!r}D * sum(score * share) AS score"
    )
    scores = nodes.select("node", F.lit(initial_score).alias("score"))
    for step in range(1, steps + 1):
        scores = (
            transitions.join(scores, strategy="shuffle_hash")
            .groupBy(F.col("other").alias("node"))
            .agg(new_score)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node")
