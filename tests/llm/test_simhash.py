"""Compare SimHash fingerprints with a reference implementation and the grid join with an all-pairs search."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pitchside.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_pairs,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents,
    to_sorted_tuples,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def fingerprint_by_definition(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c a b c",
        "É é A a",
        generate_text(0, 32_770),
        generate_text(1, 32_771),
        "a b " * 70_000,
    ]:
        assert fingerprint((text or "").encode(), 3) == _to_signed_int64(
            fingerprint_by_definition(text)
        )


@pytest.mark.parametrize(
    ("max_bits", "segment_bits", "tile_members"),
    [(2, 2, 1024), (2, 4, 4), (0, 2, 1024), (1, 8, 1024), (3, 4, 1024), (4, 16, 50)],
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    strained_spark, max_bits, segment_bits, tile_members
):
    rng = random.Random(0)
    values = [
        0,
        2**64 - 1,
        0x5555555555555555,
        *[rng.getrandbits(64) for _ in range(10)],
    ]
    for _ in range(500):
        low_bit = rng.choice([0, 60, rng.randrange(61)])
        values.append(
            rng.choice(values)
            ^ 1 << rng.randrange(low_bit, low_bit + 4)
            ^ rng.choice([0, 1 << low_bit])
        )
    values = sorted(set(map(_to_signed_int64, values)))
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]
    fingerprints_df = table(
        strained_spark, [(value,) for value in values], "fingerprint bigint"
    )
    assert (
        to_sorted_tuples(
            find_fingerprint_pairs(
                fingerprints_df, max_bits, segment_bits, tile_members
            ).collect()
        )
        == expected
    )


def test_near_duplicates_are_grouped_transitively(strained_spark):
    texts = [
        generate_text(seed, 300 + 2 * step) for seed in range(4) for step in range(25)
    ] + [generate_text(9, 60)] * 50
    random.Random(0).shuffle(texts)
    fingerprints = dict(enumerate(map(fingerprint_by_definition, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = find_connected_components(fingerprints, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in expected.items()
    )
    docs_df = make_documents(strained_spark, list(enumerate(texts)))
    assert (
        dict(near_duplicate_groups(docs_df).select("doc_id", "component_id").collect())
        == expected
    )
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs_df).collect()
    ) == sorted(set(expected.values()))


def test_deduplication_handles_edge_cases(spark):
    unique_rows = [
        (1, "a b c"),
        (1, "d e f"),
        (None, "g h i"),
        (10, None),
        *enumerate(EDGE_CASE_TEXTS[3:], 20),
    ]
    component_by_duplicate = {
        (1, "a b c"): 1,
        (None, "A  b\nC"): 1,
        (None, "g h i"): None,
        (11, ""): 10,
        (12, " \n"): 10,
    }
    docs_df = add_conflicting_columns(
        make_documents(spark, [*unique_rows, *component_by_duplicate])
    )
    expected_groups = [(doc_id, doc_id) for doc_id, _ in unique_rows] + [
        (row[0], component_id) for row, component_id in component_by_duplicate.items()
    ]
    assert to_sorted_tuples(
        near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    ) == to_sorted_tuples(expected_groups)
    actual_df = drop_near_duplicates(docs_df)
    expected_df = add_conflicting_columns(make_documents(spark, unique_rows))
    assert (actual_df.dtypes, to_sorted_tuples(actual_df.collect())) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df.collect()),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
