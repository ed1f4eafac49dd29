"""Approximate nearest neighbour search for low-dimensional vectors, with cost linear in the number of vectors.

Points are sorted along several Z-order curves, each over a randomly rotated and shifted copy of the space, and
each ordering is split into equal-sized leaves. Nearby points share a leaf on most curves, so an exact search
within each leaf finds nearly all true neighbours. Leaves are split by position rather than by value, so
duplicate points span many leaves instead of forming one skewed bucket.
"""

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.picks import top_per_key
from pitchside.operators.scan import OrderedGroups, RunningSum

CURVES = 10
LEAF_POINTS = 512

# Pickle the UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _z_order(vectors: np.ndarray, curve: int, radius: float) -> list[bytes]:
    """Compute each vector's Z-order key by interleaving the bits of its rotated and shifted coordinates."""
    rng = np.random.default_rng(curve)
    n_dims = vectors.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))
    normalized = (vectors @ rotation / radius + 1) / 4 + rng.uniform(0.01, 0.49, n_dims)
    quantized = (normalized * 2**16).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        len(vectors), n_dims, 16
    )
    return [
        key.tobytes()
        for key in np.packbits(
            bits.transpose(0, 2, 1).reshape(len(vectors), -1), axis=1
        )
    ]


def _with_z_order(
    batches: Iterator[pd.DataFrame], curves: int, radius: float
) -> Iterator[pd.DataFrame]:
    for points in batches:
        for curve in range(curves if len(points) else 0):
            yield points.assign(
                curve=curve, z_order=_z_order(np.stack(points["vector"]), curve, radius)
            )


def _search_leaf(leaf: pd.DataFrame, count: int) -> pd.DataFrame:
    """Find each point's exact nearest neighbours within the leaf, excluding the point itself."""
    leaf = leaf.sort_values("id")
    ids = leaf["id"].to_numpy()
    vectors = np.stack(leaf["vector"])
    squared_distances = sum(
        np.subtract.outer(coords, coords) ** 2 for coords in vectors.T
    )
    np.fill_diagonal(squared_distances, np.inf)
    count = min(count, len(ids) - 1)
    nearest_idx = np.argpartition(squared_distances, count, axis=1)[:, :count]
    distances = np.sqrt(np.take_along_axis(squared_distances, nearest_idx, axis=1))
    return pd.DataFrame(
        {
            "id": np.repeat(ids, count),
            "neighbour": ids[nearest_idx].ravel(),
            "distance": distances.ravel(),
        }
    )


def nearest_neighbours(
    points: DataFrame, count: int, curves: int = CURVES, leaf_size: int = LEAF_POINTS
) -> DataFrame:
    """Return `count` approximate neighbours per point (`id`, `vector`), with exact Euclidean `distance` and `place`."""
    points = materialize(points.select("id", "vector"))
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    n_points, radius = points.agg(
        F.greatest(F.count("*"), F.lit(1)), F.max(norm)
    ).first()
    n_leaves = ceil(n_points / leaf_size)
    indexed_points = points.mapInPandas(
        partial(
            _with_z_order, curves=curves if n_leaves > 1 else 1, radius=radius or 1.0
        ),
        "id bigint, vector array<double>, curve int, z_order binary",
    )
    # Leaf sizes differ by at most one, which avoids an undersized final leaf.
    base_size, remainder = divmod(n_points, n_leaves)
    rank = f"((position - 1) % {n_points}L)"
    leaf_id = F.expr(
        f"greatest({rank} DIV {base_size + 1}, ({rank} - {remainder}L) DIV {base_size})"
    )
    candidates = (
        OrderedGroups.whole(materialize(indexed_points), ["curve", "z_order", "id"])
        .scan(position=RunningSum("1"))
        .rows()
        .select("curve", leaf_id.alias("leaf"), "id", "vector")
        .groupBy("curve", "leaf")
        .applyInPandas(
            lambda leaf: _search_leaf(leaf, count),
            "id bigint, neighbour bigint, distance double",
        )
    )
    return top_per_key(
        candidates.repartition("id").distinct(),
        ["id"],
        [F.round("distance", 9), "neighbour"],
        count,
    )
