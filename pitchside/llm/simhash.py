"""Detect near-duplicate documents with SimHash, using a grid index over the bit counts of fingerprint segments.

Counting the set bits in each segment maps a fingerprint to a point on an integer grid. Flipping a bit moves the point
by at most one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Two points within k steps share a cell within ceil(k / 2) steps of both, so the range join becomes an
equi-join on these cells. Candidate pairs are then verified by exact Hamming distance. There are no false negatives.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchside.files import materialize
from pitchside.llm.buckets import TILE_SIZE, find_hamming_pairs
from pitchside.llm.documents import (
    document_key,
    compute_text_metrics,
    split_by_possible_match,
)
from pitchside.operators.components import with_components
from pitchside.operators.joins import lookup_join

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text by bitwise majority vote over the XXH64 hashes of its shingles.

    Only A-Z are lowercased. A text shorter than `shingle_words` is a single shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *[words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)]
        )
        hashes = np.array(
            [xxh64_intdigest(shingle, _SEED) for shingle in map(b" ".join, shingles)],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _explode_nearby_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Emit one row per fingerprint and grid cell within `radius` steps. A cell id has one digit per segment."""
    base, mask = segment_bits + 1, 2**segment_bits - 1
    strides = [base**segment for segment in range(64 // segment_bits)]
    origin_cell = " + ".join(
        f"{stride}L * bit_count(shiftright(fingerprint, {segment * segment_bits}) & {mask}L)"
        for segment, stride in enumerate(strides)
    )
    cells = fingerprints.selectExpr(
        "fingerprint", f"{origin_cell} AS bucket", f"{-strides[-1]}L AS move"
    )
    offsets = F.array(
        *[
            F.lit(offset).cast("bigint")
            for offset in (0, *strides, *[-stride for stride in strides])
        ]
    )
    in_bounds = f"if(next = 0, true, (bucket div abs(next)) % {base} != if(next < 0, 0, {segment_bits}))"
    for _ in range(radius):
        # Apply offsets in ascending order to avoid emitting the same cell for every permutation of them.
        expanded = cells.select("*", F.explode(offsets).alias("next")).filter(
            f"next >= move AND {in_bounds}"
        )
        cells = expanded.selectExpr(
            "fingerprint", "bucket + next AS bucket", "next AS move"
        )
    return cells.drop("move")


def find_fingerprint_pairs(
    fingerprints: DataFrame,
    max_bits: int = 2,
    segment_bits: int = 2,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all pairs `p1 < p2` of distinct `fingerprint` values within Hamming distance `max_bits`.

    Narrower segments generate more cells but are more selective. With 2-bit segments and `max_bits` 2, a fingerprint
    expands to 49 cells on average, and two unrelated ones collide with probability 2e-11; with 4-bit segments it is
    31 cells and 3e-7.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("A segment has 2, 4, 8 or 16 bits.")
    return find_hamming_pairs(
        _explode_nearby_cells(fingerprints, (max_bits + 1) // 2, segment_bits),
        max_bits,
        tile_size,
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's `document` and `fingerprint`, with its group's canonical document (`first`) and row count."""
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    hashed = materialize(
        compute_text_metrics(
            docs, lambda text: (hash_text(text),), "fingerprint bigint", document_key()
        )
    )
    nulls_last_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("n")
        )
    )
    edges = materialize(
        find_fingerprint_pairs(distinct.select("fingerprint"), max_bits)
    )
    nodes = materialize(
        with_components(distinct.withColumnRenamed("fingerprint", "node"), edges)
    )
    groups = nodes.groupBy("component").agg(
        F.min("first")["document"].alias("first"), F.sum("n").alias("group_size")
    )
    labels = lookup_join(
        nodes.selectExpr("node AS fingerprint", "component"), groups, ["component"]
    ).drop("component")
    return lookup_join(hashed, labels, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with the `component_id` and `group_size` of its group.

    Documents are linked if their fingerprints differ in at most `max_bits` bits. Each connected component is a group,
    identified by its lowest `doc_id`. Fingerprints are deduplicated before the search, so copies add no extra pairs.

    Null, empty and blank texts have fingerprint 0 and are matched normally; long texts are not truncated. Duplicate
    rows are preserved. Rows with a null id are also grouped, and a group containing only such rows has a null
    `component_id`. Other columns are ignored, and empty input returns an empty result.
    """
    grouped = _assign_groups(docs, shingle_words, max_bits)
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all input columns.

    The row with the lowest id is kept. Ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    duplicates = _assign_groups(docs, shingle_words, max_bits).filter("group_size > 1")
    keep_flags = materialize(
        duplicates.selectExpr("document", "document = first AS stays")
    )
    unmatched, candidates = split_by_possible_match(docs, keep_flags)
    deduped = candidates.join(
        keep_flags.filter("NOT stays"), "document", "left_anti"
    ).dropDuplicates(["document"])
    return unmatched.unionByName(deduped).select("row.*")
