"""Exact top-k maximum inner product search without scoring every query-item pair.

Items are partitioned into cells around sampled pivots. A cell's bounding box gives an upper bound on its items' inner
products. Each query searches its highest-bound cells to set a threshold, then all cells whose bound meets it.
"""

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.joins import lookup_join
from pitchside.operators.picks import top_per_key

# Limits the number of pivots and bounding boxes sent to each task.
MAX_CELLS = 16_384

_INITIAL_CELLS = 2
_CHUNK_ROWS = 256
# Products are compared after rounding to 9 decimals, so prune a cell only if it misses the threshold by more.
_TOLERANCE = 1e-8

# Pickle the UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        batch[offset : offset + _CHUNK_ROWS]
        for batch in batches
        for offset in range(0, len(batch), _CHUNK_ROWS)
    )


def _nearest_pivots(
    batches: Iterator[pd.DataFrame], pivots: np.ndarray, scale: np.ndarray
) -> Iterator[pd.DataFrame]:
    pivots = pivots * scale
    for chunk in _chunks(batches):
        distances = (pivots**2).sum(axis=1) - 2 * (
            np.stack(chunk["item"]) * scale
        ) @ pivots.T
        yield pd.DataFrame(
            {"item_id": chunk["item_id"], "cell": distances.argmin(axis=1)}
        )


def _cells_to_search(
    batches: Iterator[pd.DataFrame], boxes: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    """Yield the cells whose bound meets each query's threshold (`bar`), or its top cells if `bar` is absent."""
    cells = boxes["cell"].to_numpy()
    box_mins = np.stack(boxes["low"])
    box_maxs = np.stack(boxes["high"])
    for chunk in _chunks(batches):
        vectors = np.stack(chunk["query"])
        upper_bounds = (
            vectors.clip(min=0) @ box_maxs.T + vectors.clip(max=0) @ box_mins.T
        )
        if "bar" in chunk:
            thresholds = chunk["bar"].to_numpy() - _TOLERANCE
        else:
            thresholds = np.sort(upper_bounds, axis=1)[
                :, -min(_INITIAL_CELLS, len(cells))
            ]
        query_idx, cell_idx = np.nonzero(upper_bounds >= thresholds[:, None])
        yield pd.DataFrame(
            {
                "query_id": chunk["query_id"].to_numpy()[query_idx],
                "cell": cells[cell_idx],
            }
        )


def _assign_cells(
    items: DataFrame, queries: DataFrame, n_items: int
) -> tuple[DataFrame, pd.DataFrame]:
    """Return items with their `cell`, and each cell's bounding box. Cells are narrow on axes that dominate queries."""
    sampled = items.orderBy(F.xxhash64("item_id")).limit(
        min(MAX_CELLS, ceil(sqrt(n_items)))
    )
    pivots = np.array(
        sorted(row.item for row in materialize(sampled.select("item")).collect())
    )
    axes = range(pivots.shape[1])
    scale = np.array(
        queries.selectExpr(
            *[f"sqrt(avg(pow(query[{axis}], 2)))" for axis in axes]
        ).first()
    )
    assign = partial(_nearest_pivots, pivots=pivots, scale=scale)
    cells = items.select("item_id", "item").mapInPandas(
        assign, "item_id bigint, cell bigint"
    )
    indexed_items = materialize(items.join(cells, "item_id"))
    low, high = [
        F.array(*[agg_func(F.col("item")[axis]) for axis in axes])
        for agg_func in (F.min, F.max)
    ]
    return (
        indexed_items,
        indexed_items.groupBy("cell")
        .agg(low.alias("low"), high.alias("high"))
        .toArrow()
        .to_pandas(),
    )


def top_inner_products(
    queries: DataFrame, items: DataFrame, count: int, eligible: str = "true"
) -> DataFrame:
    """Return the top `count` items (`item_id`, `item`, ...) per query (`query_id`, `query`) with `product` and `place`.

    `eligible` is a SQL predicate on a query-item pair. Ties are broken by ascending item ID.
    """
    queries = materialize(queries)
    n_items = items.count()
    if not n_items or queries.isEmpty():
        return (
            items.limit(0)
            .drop("item")
            .selectExpr("0L AS query_id", "*", "0D AS product", "0 AS place")
        )
    indexed_items, boxes = _assign_cells(items, queries, n_items)
    product = F.expr(
        " + ".join(
            f"query[{axis}] * item[{axis}]" for axis in range(len(boxes["low"][0]))
        )
    )

    def search(query_df: DataFrame) -> DataFrame:
        probes = query_df.mapInPandas(
            partial(_cells_to_search, boxes=boxes), "query_id bigint, cell bigint"
        )
        scored = lookup_join(
            materialize(probes.join(query_df, "query_id")), indexed_items, ["cell"]
        ).withColumn("product", product)
        candidates = (
            scored.where(f"product >= bar - {_TOLERANCE}")
            if "bar" in query_df.columns
            else scored
        )
        return top_per_key(
            candidates.where(eligible),
            ["query_id"],
            [F.round("product", 9).desc(), "item_id"],
            count,
        )

    thresholds = (
        search(queries)
        .where(f"place = {count}")
        .selectExpr("query_id", "product AS bar")
    )
    bounded_queries = materialize(
        queries.join(thresholds, "query_id", "left").fillna(
            {"bar": -sys.float_info.max}
        )
    )
    return search(bounded_queries).select(
        "query_id", *items.drop("item").columns, "product", "place"
    )
