"""Compare query results on the sample corpus with plain Python reference implementations."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from pitchside.llm import queries
from pitchside.sources.tables import get_table_path
from tests.llm.corpus import (
    find_connected_components,
    encode_with_library_tokenizer,
    split_words,
)
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_simhash import fingerprint_by_definition

pytestmark = pytest.mark.side_by_side


def _read_documents(data_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(get_table_path(data_dir, "documents"))
        .sort_by("doc_id")
        .to_pylist()
    }


def _crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_token_records(spark, sample_season):
    expected, start = [], 0
    for doc_id, row in _read_documents(sample_season).items():
        token_ids = [*encode_with_library_tokenizer(row["text"]), 0]
        expected.append((doc_id, start, len(token_ids), _crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(row[:4] for row in queries.token_records(spark, sample_season).collect())
        == expected
    )


def test_fuzzy_line_dedup(spark, sample_season):
    docs = _read_documents(sample_season)
    results = queries.fuzzy_line_dedup(spark, sample_season).collect()
    assert sorted(row.doc_id for row in results) == list(docs)
    input_lines = {line for row in docs.values() for line in row["text"].split("\n")}
    output_counts = Counter(
        line
        for row in results
        for line in row.text.split("\n")
        if any(map(str.isalnum, line))
    )
    assert (
        set(output_counts.values()) == {1}
        and output_counts.keys() < input_lines
        and len(output_counts) >= 0.95 * len(input_lines)
    )


def test_source_mix(spark, sample_season):
    docs = _read_documents(sample_season)
    source_sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for row in docs.values():
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = compute_reference_targets(source_sizes)
    results = sorted(queries.source_mix(spark, sample_season).collect())
    for row, doc in zip(results, docs.values(), strict=True):
        source = doc["source"]
        assert row[:4] == (
            doc["doc_id"],
            len(split_words(doc["text"])),
            source_sizes[source],
            approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
        probability = targets[source] / source_sizes[source] % 1
        variance[source] += probability * (1 - probability) * row.size**2
    assert sampled_sizes == {
        name: approx(target, abs=3 * variance[name] ** 0.5)
        for name, target in targets.items()
    }
    assert sampled_sizes == approx(targets, rel=0.15)
    assert sampled_sizes.total() == approx(1.5 * source_sizes.total(), rel=0.05)


def test_simhash_groups(spark, sample_season):
    fingerprints = {
        doc_id: fingerprint_by_definition(row["text"])
        for doc_id, row in _read_documents(sample_season).items()
    }
    component_ids = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        sorted(
            row[:3] for row in queries.simhash_groups(spark, sample_season).collect()
        )
        == expected
    )


def test_packed_pieces(spark, sample_season):
    tokens_by_doc = {
        doc_id: [*encode_with_library_tokenizer(row["text"]), 1]
        for doc_id, row in _read_documents(sample_season).items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in (
        queries.packed_pieces(spark, sample_season).orderBy("doc_id", "start").collect()
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == _crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() >= 0.98 * 2048 * len(sequence_lengths)


def test_embedding_groups(spark, sample_season):
    embeddings = pq.read_table(get_table_path(sample_season, "embeddings")).sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = list(
        zip(
            embeddings["vec_id"].to_pylist(),
            (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1,
            strict=True,
        )
    )
    assert (
        sorted(
            row[:2] for row in queries.embedding_groups(spark, sample_season).collect()
        )
        == expected
    )
