"""Connected components of an undirected graph using randomized contraction.

Each step merges every node into the lowest-ranked node of its neighbourhood under a new pseudo-random ordering. The
graph shrinks by a constant fraction per step regardless of its diameter (Bögeholz et al., "In-database connected
component analysis", 2020). By default, the neighbourhood extends beyond adjacent nodes to all nodes reachable
through edges in the same partition, which eliminates most of the final steps.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.joins import lookup_join
from pitchside.operators.pairs import join_node_values
from pitchside.operators.skew import estimated_bytes

NeighbourExpansion = Callable[[DataFrame, int], DataFrame]

# Limits task memory to one million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100
_BYTES_PER_TASK = 4 * 2**20

# Pickle the UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def min_component_labels(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest node index in its connected component."""
    labels = np.arange(n_nodes)
    while np.diff(endpoint_labels := labels[edges]).any():
        np.minimum.at(labels, endpoint_labels.max(axis=1), endpoint_labels.min(axis=1))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _propose_leaders(
    batches: Iterator[pd.DataFrame], step: int
) -> Iterator[pd.DataFrame]:
    # Multiplying by an odd number permutes the 64-bit integers.
    multiplier = np.random.default_rng(step).integers(2**62) * 2 + 1
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pd.concat(chunk).to_numpy().ravel()
        ranks, first_idx, inverse_idx = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        leaders = min_component_labels(inverse_idx.reshape(-1, 2), len(ranks))
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[leaders], "leader_rank": ranks[leaders]}
        )


def within_task(edges: DataFrame, step: int) -> DataFrame:
    """Propose the lowest-ranked node of each partition-local component as the leader of its nodes."""
    return edges.mapInPandas(
        partial(_propose_leaders, step=step),
        "node bigint, leader bigint, leader_rank bigint",
    )


def among_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Propose each edge's lower-ranked endpoint as leader of both. Takes more steps, but runs no Python on executors.

    Even steps rank nodes by ID, which contracts a star centred on a low-ID node in a single step.
    """
    rank1, rank2 = [
        f"xxhash64({endpoint}, {step})" if step % 2 else endpoint
        for endpoint in ("p1", "p2")
    ]
    return edges.selectExpr(
        "explode(array(p1, p2)) AS node",
        f"if({rank1} < {rank2}, p1, p2) AS leader",
        f"least({rank1}, {rank2}) AS leader_rank",
    )


def _materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize `df` and coalesce it by estimated size, so the small final steps avoid a shuffle."""
    materialized = materialize(df)
    return materialized.coalesce(estimated_bytes(materialized) // _BYTES_PER_TASK + 1)


def connected_components(
    edges: DataFrame, expand_neighbours: NeighbourExpansion = within_task
) -> DataFrame:
    """Return the `component` (its lowest node ID) and component `size` for each node in `edges` (`p1`, `p2`)."""
    edges = edges.select("p1", "p2")
    mappings = []
    for step in count():
        proposals = expand_neighbours(edges, step)
        mappings.append(
            _materialize_compacted(
                proposals.groupBy("node").agg(
                    F.min_by("leader", "leader_rank").alias("root")
                )
            )
        )
        cut_edges = join_node_values(edges, mappings[-1], "root").where(
            "root1 != root2"
        )
        edges = _materialize_compacted(
            cut_edges.selectExpr(
                "least(root1, root2) AS p1", "greatest(root1, root2) AS p2"
            ).distinct()
        )
        if edges.isEmpty():
            break
    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, roots.selectExpr("node AS root", "root AS final"), ["root"], "left"
        )
        roots = _materialize_compacted(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"]).select("node", "component", "size")


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    expand_neighbours: NeighbourExpansion = within_task,
) -> DataFrame:
    """Add `component` and `size` to rows with a unique `node`. Isolated nodes form singleton components."""
    labelled = nodes.join(
        connected_components(edges, expand_neighbours), "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node")).fillna(
        {"size": 1}
    )
