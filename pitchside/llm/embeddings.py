"""Near-duplicate embedding detection: generate candidates from binary codes, then verify by exact cosine similarity.

1. Identical vectors are deduplicated, and each distinct one is quantized to a code and correction factor (see `codes`).
2. Only the codes are shuffled, into buckets keyed by sign bits in several LSH tables. Within each bucket, inner
   products are estimated, and a pair is pruned if its upper confidence bound is below the threshold.
3. Full vectors are fetched only for the remaining candidate pairs, which are verified in double precision.

Each pair is assigned to the first table in which it collides, so it is counted once. Pairs are never materialised as
rows: a task returns a link count and a component root (`leader`) per vector. Skewed buckets are split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.llm.buckets import TILE_SIZE, split_into_tiles
from pitchside.llm.codes import LshBands, QuantizedVectors, Quantizer
from pitchside.operators.components import min_component_labels, with_components
from pitchside.operators.joins import lookup_join

_CODES_SCHEMA = "node bigint, dimensions int, signs binary, alignment float, sketch binary, step float, keys array<bigint>"
_TASK_KEYS = ["dimensions", "table", "bucket", "low_tile", "high_tile"]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    A pair at exactly `min_cosine` shares a bucket with probability `recall`, and more similar pairs almost always do.
    The confidence bound spans `deviations` standard deviations. Buckets hold about `bucket_members` vectors regardless
    of input size, and any bucket larger than `tile_members` is split across tasks.
    """

    min_cosine: float = 0.95
    recall: float = 0.99
    deviations: float = 4.0
    bucket_members: int = 256
    tile_members: int = TILE_SIZE
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("The cosine and the recall lie strictly between 0 and 1.")


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling them first to avoid overflow."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _encode(
    batches: Iterator[pa.RecordBatch], bands: LshBands, seed: int
) -> Iterator[pa.RecordBatch]:
    get_quantizer = lru_cache(4)(partial(Quantizer, seed=seed))
    for batch in batches:
        for dimensions in batch["dimensions"].unique().tolist():
            rows = batch.filter(pc.field("dimensions") == dimensions)
            codes = get_quantizer(dimensions).encode(
                _normalize_vectors(rows["embedding"])
            )
            packed = {
                "signs": list(map(bytes, codes.signs)),
                "sketch": list(map(bytes, codes.sketch)),
            }
            columns = {
                "node": rows["node"],
                "dimensions": rows["dimensions"],
                **codes._asdict(),
                **packed,
            }
            yield pa.record_batch({**columns, "keys": list(bands.keys(codes.signs))})


def _extract_codes(group: pa.Table) -> QuantizedVectors:
    def to_matrix(col_name: str) -> np.ndarray:
        return np.frombuffer(b"".join(group[col_name].to_numpy()), np.uint8).reshape(
            group.num_rows, -1
        )

    return QuantizedVectors(
        to_matrix("signs"),
        group["alignment"].to_numpy(),
        to_matrix("sketch"),
        group["step"].to_numpy(),
    )


def _find_candidate_pairs(
    group: pa.Table, bands: LshBands, config: SearchConfig
) -> np.ndarray:
    """Return candidate row index pairs within one tile or across two, skipping any that collide in an earlier table."""
    codes = _extract_codes(group)
    nodes = group["node"].to_numpy()
    tiles = group["own_tile"].to_numpy()
    low_tile = group["low_tile"][0].as_py()
    high_tile = group["high_tile"][0].as_py()
    left = np.flatnonzero(tiles == low_tile)
    right = np.flatnonzero(tiles == high_tile)
    left_idx, right_idx = np.nonzero(
        codes.take(left).may_reach(
            codes.take(right), config.min_cosine, config.deviations
        )
    )
    pairs = np.column_stack([left[left_idx], right[right_idx]])
    if low_tile == high_tile:
        pairs = pairs[nodes[pairs[:, 0]] < nodes[pairs[:, 1]]]
    if len(pairs):
        for earlier_keys in bands.keys(codes.signs).T[: group["table"][0].as_py()]:
            pairs = pairs[earlier_keys[pairs[:, 0]] != earlier_keys[pairs[:, 1]]]
    return pairs


def _verify_candidates(
    group: pa.Table, bands: LshBands, config: SearchConfig
) -> pa.Table:
    """Verify pairs by exact cosine. Return each linked node's link count and lowest connected node within the group."""
    group = group.sort_by("node")
    pairs = _find_candidate_pairs(group, bands, config)
    unit_vectors = _normalize_vectors(group["embedding"])
    sources, offsets = np.unique(pairs[:, 0], return_index=True)
    cosines = [
        unit_vectors[dst] @ unit_vectors[src]
        for src, dst in zip(sources, np.split(pairs[:, 1], offsets[1:]))
    ]
    links = pairs[np.concatenate([[], *cosines]) >= config.min_cosine]
    nodes = group["node"].to_numpy()
    n_links = np.zeros(group.num_rows, np.int64)
    np.add.at(
        n_links, links.ravel(), group["copies"].to_numpy()[links[:, ::-1].ravel()]
    )
    result = pa.table(
        {
            "node": nodes,
            "n_links": n_links,
            "leader": nodes[min_component_labels(links, len(nodes))],
        }
    )
    return result.filter(n_links > 0)


def _find_links(distinct_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return (`node`, `n_links`, `leader`) rows: partial link counts to sum per node, and edges spanning components."""
    bands = LshBands.for_recall(
        config.recall,
        config.min_cosine,
        distinct_df.count() / config.bucket_members,
        config.seed,
    )
    vectors_df = distinct_df.select(
        "node", F.size("embedding").alias("dimensions"), "embedding"
    )
    codes_df = materialize(
        vectors_df.mapInArrow(
            partial(_encode, bands=bands, seed=config.seed), _CODES_SCHEMA
        )
    )
    entries_df = codes_df.select("*", F.posexplode("keys").alias("table", "key"))
    entries_df = entries_df.withColumn(
        "bucket", F.xxhash64("dimensions", "table", "key")
    ).drop("keys", "key")
    tiled_df = split_into_tiles(entries_df, "node", config.tile_members)
    tiled_df = (
        entries_df.selectExpr("*", "0L AS own_tile", "0L AS other_tile")
        if tiled_df is None
        else tiled_df
    )
    tile_pair_exprs = (
        "least(own_tile, other_tile) AS low_tile",
        "greatest(own_tile, other_tile) AS high_tile",
    )
    tasks_df = tiled_df.selectExpr("*", *tile_pair_exprs).drop("other_tile")

    def select_candidates(group: pa.Table) -> pa.Table:
        return group.take(np.unique(_find_candidate_pairs(group, bands, config)))

    def verify(group: pa.Table) -> pa.Table:
        return _verify_candidates(group, bands, config)

    candidates_df = tasks_df.groupBy(*_TASK_KEYS).applyInArrow(
        select_candidates, tasks_df.schema.toNullable()
    )
    enriched_df = candidates_df.join(
        distinct_df.select("node", "copies", "embedding"), "node"
    )
    return materialize(
        enriched_df.groupBy(*_TASK_KEYS).applyInArrow(
            verify, "node bigint, n_links bigint, leader bigint"
        )
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows found with similarity of at least `min_cosine`; pairs below it are never linked.
    `component_id` is the minimum id in the connected component, and the row with that id is marked as `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Each row counts as a separate vector, so duplicate rows link to each other and get the same
    result. A row with a null id is linked as usual, but never supplies a `component_id` and is never kept. Other
    columns are ignored, and empty input returns an empty result.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    # Use two hashes, since a single 64-bit hash would have collisions across billions of vectors.
    hash_expr = f"if({is_valid}, struct(xxhash64(embedding) AS a, xxhash64('again', embedding) AS b), NULL) AS content"
    hashed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", hash_expr, "embedding"
    )
    distinct_df = hashed_df.groupBy("content").agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("lowest"),
    )
    # Node ids are non-deterministic, but stable once materialised.
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    ).filter("content IS NOT NULL")

    links_df = _find_links(distinct_df, config)
    edges_df = links_df.filter("leader != node").selectExpr(
        "leader AS p1", "node AS p2"
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("found"))
    nodes_df = materialize(
        with_components(
            distinct_df.drop("embedding").join(link_counts_df, "node", "left"), edges_df
        )
    )
    component_ids_df = nodes_df.groupBy("component").agg(
        F.min("lowest").alias("lowest_reached")
    )
    results_df = lookup_join(nodes_df, component_ids_df, ["component"])
    results_df = results_df.selectExpr(
        "content", "copies - 1 + coalesce(found, 0) AS n_links", "lowest_reached"
    )

    labelled_df = lookup_join(
        materialize(hashed_df.drop("embedding")), results_df, ["content"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(lowest_reached, vec_id) AS component_id",
    )
    return labelled_df.selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
