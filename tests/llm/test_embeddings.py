"""Test similarity estimates against exact inner products, and near-duplicate search against brute force."""

import numpy as np
import pytest
from pytest import approx

from pitchside.llm.codes import LshBands, Quantizer
from pitchside.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from tests.llm.corpus import (
    find_connected_components,
    to_sorted_tuples,
    table,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

_VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = _normalise_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def _find_near_duplicates(
    spark, vectors: np.ndarray, config: SearchConfig = SearchConfig()
) -> list:
    return sorted(
        find_near_duplicate_vectors(
            table(spark, list(enumerate(vectors.tolist())), _VECTORS_SCHEMA), config
        ).collect()
    )


@pytest.mark.parametrize("cosine", [-0.4, 0.5, 0.95])
def test_estimates_are_unbiased_over_rotations(cosine):
    pair = np.array([[1, *[0] * 19], [cosine, (1 - cosine**2) ** 0.5, *[0] * 18]])
    codes = [Quantizer(20, seed).encode(pair) for seed in range(1500)]
    estimates = [float(pair_codes.estimates(pair_codes)[0, 1]) for pair_codes in codes]
    assert np.mean(estimates) == approx(
        cosine, abs=4 * np.std(estimates) / len(codes) ** 0.5
    )


def test_error_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64, seed=0)
    unit_vectors = _normalise_vectors(rng.normal(size=(2000, 64)))
    candidate_mask = quantizer.encode(unit_vectors).may_reach(
        quantizer.encode(_generate_vectors_at_cosine(unit_vectors, 0.95, rng)), 0.95, 4
    )
    assert (candidate_mask == np.eye(2000, dtype=bool)).all()


@pytest.mark.parametrize("n_buckets", [1, 300, 10**7])
def test_lsh_bands_reach_target_recall_for_any_bucket_count(n_buckets):
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64, seed=0)
    unit_vectors = _normalise_vectors(rng.normal(size=(4000, 64)))
    bands = LshBands.for_recall(0.99, 0.95, n_buckets, seed=0)
    left_keys, right_keys = [
        bands.keys(quantizer.encode(vectors).signs)
        for vectors in (
            unit_vectors,
            _generate_vectors_at_cosine(unit_vectors, 0.95, rng),
        )
    ]
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.985


def test_matches_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(0)
    above = _normalise_vectors(rng.normal(size=(1000, 64)))
    below = _normalise_vectors(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            above,
            _generate_vectors_at_cosine(above, 0.950001, rng),
            below,
            _generate_vectors_at_cosine(below, 0.949999, rng),
        ]
    )
    n_links = np.array(
        [
            row.n_links
            for row in _find_near_duplicates(
                spark, vectors * rng.uniform(0.1, 9, (4000, 1))
            )
        ]
    )
    assert (
        n_links[:2000].mean() >= 0.98
        and n_links.max() == 1
        and not n_links[2000:].any()
    )


@pytest.mark.parametrize("tile_members", [1024, 20])
def test_edge_counts_and_components_match_brute_force(strained_spark, tile_members):
    rng = np.random.default_rng(1)
    background = _normalise_vectors(rng.normal(size=(200, 32)))
    chain = [_normalise_vectors(rng.normal(size=(1, 32)))]
    for _ in range(30):
        chain.append(_generate_vectors_at_cosine(chain[-1], 0.97, rng))
    dense_cluster = _generate_vectors_at_cosine(background[[0] * 120], 0.975, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                background,
                *chain,
                dense_cluster,
                dense_cluster[[0] * 100],
                background[:5],
            ]
        )
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    config = SearchConfig(recall=0.999999, bucket_members=32, tile_members=tile_members)
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in component_ids
    ]
    assert _find_near_duplicates(strained_spark, vectors, config) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    cases = [
        *[
            (vec_id, vector, 0, vec_id, True)
            for vec_id, vector in enumerate(invalid_vectors * 2, 100)
        ],
        *[(1, [1.0, 0.0], 4, 1, True)] * 2,
        (2, [1e300, 1e299], 4, 1, False),
        (3, [1e-320, 0.0], 4, 1, False),
        (None, [2.0, 0.0], 4, 1, False),
        (None, [0.0, 2.0], 0, None, False),
        (4, [-1.0, 0.0], 0, 4, True),
        (5, [1.0, 0.0, 0.0], 0, 5, True),
        (6, [1.0] * 1000, 1, 6, True),
        (7, [2.0] * 1000, 1, 6, False),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, [case[:2] for case in cases], _VECTORS_SCHEMA)
    )
    assert to_sorted_tuples(
        find_near_duplicate_vectors(vectors_df).collect()
    ) == to_sorted_tuples((case[0], *case[2:]) for case in cases)


def test_handles_empty_input(spark):
    assert _find_near_duplicates(spark, np.empty((0, 4))) == []
