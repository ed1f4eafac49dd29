"""Test cut points against naive dynamic programming, and packed sequences against the original token stream."""

import random
from itertools import accumulate, pairwise

import pytest

from pitchside.llm.packing import PackingRules, find_optimal_cuts, pack, explode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    unpack_token_ids,
    to_sorted_tuples,
    encode_with_library_tokenizer,
    library_tokenizer,
    generate_text,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def test_find_optimal_cuts_returns_minimum_cost_cuts():
    rng = random.Random(0)
    for _ in range(300):
        window = rng.randint(1, 30)
        positions = list(
            accumulate([0] + [rng.randint(1, window) for _ in range(rng.randrange(40))])
        )
        penalties = {position: rng.choice([0, 3, 20]) for position in positions}
        min_cost = {0: 0}
        for end in positions[1:]:
            min_cost[end] = penalties[end] + min(
                min_cost[start] + window - (end - start)
                for start in min_cost
                if end - start <= window
            )
        cuts = find_optimal_cuts(positions, list(penalties.values()), window)
        assert (cuts[0], cuts[-1]) == (0, positions[-1]) and all(
            0 < b - a <= window for a, b in pairwise(cuts)
        )
        assert (
            sum(window - (b - a) + penalties[b] for a, b in pairwise(cuts))
            == min_cost[positions[-1]]
        )


@pytest.mark.parametrize(
    "rules",
    [PackingRules(), PackingRules(window=50, horizon=300), PackingRules(7, horizon=1)],
)
def test_packs_every_token_exactly_once_and_in_order(strained_spark, rules):
    rows = [(3 * i, generate_text(i, i * 7 % 200)) for i in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS, 500)
    )
    rows += [
        (None, "no id"),
        (None, None),
        (7, "same"),
        (7, "same"),
        (7, "other"),
        (8, generate_text(0, 5_000)),
    ]
    packed_df = pack(
        add_conflicting_columns(make_documents(strained_spark, rows)),
        rules=rules,
        shard_bytes=20_000,
    )
    sequences = sorted(packed_df.collect())
    token_stream = [
        token
        for row in sequences
        for token in unpack_token_ids(row.token_ids)[: row.n_tokens]
    ]
    encoded_docs = [
        (doc_id, [*encode_with_library_tokenizer(text), 1])
        for doc_id, text in to_sorted_tuples(rows)
    ]
    assert token_stream == [
        token for _, token_ids in encoded_docs for token in token_ids
    ]
    for row in sequences:
        pad_length = (
            0
            if row.n_tokens in [2**power for power in range(12)]
            else rules.window - row.n_tokens
        )
        assert (
            unpack_token_ids(row.token_ids)[row.n_tokens :]
            == [rules.pad_id] * pad_length
        )
        end_offsets = list(accumulate(piece.length for piece in row.pieces))
        assert [piece.offset for piece in row.pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] == row.n_tokens <= rules.window

    reconstructed_docs, token_counts = {}, {}
    for piece in sorted(
        explode_pieces(packed_df).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    ):
        token_ids = reconstructed_docs.setdefault((piece.doc_id, piece["copy"]), [])
        assert (piece.start, 4 * piece.length) == (
            len(token_ids),
            len(piece.token_ids),
        ) and piece.length
        token_ids += unpack_token_ids(piece.token_ids)
        token_counts[piece.doc_id, piece["copy"]] = piece.doc_tokens
    assert [
        (key[0], token_ids) for key, token_ids in reconstructed_docs.items()
    ] == encoded_docs
    assert token_counts == {
        key: len(token_ids) for key, token_ids in reconstructed_docs.items()
    }


def test_cuts_at_sentence_boundaries_with_little_padding_regardless_of_partitioning(
    spark,
):
    docs_df = make_documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 30 + doc_id * 37 % 900, line_words=25))
            for doc_id in range(400)
        ],
    )
    sequences = sorted(pack(docs_df).collect())
    assert sum(row.n_tokens for row in sequences) >= 0.99 * 2048 * len(sequences)
    last_token_ids = {
        unpack_token_ids(row.token_ids)[row.n_tokens - 1] for row in sequences
    }
    assert {library_tokenizer().decode([token]) for token in last_token_ids - {1}} <= {
        ".",
        "\n",
    }
    assert sorted(pack(docs_df.repartition(7)).collect()) == sequences


def test_high_cut_penalty_prevents_splitting_documents(spark):
    rules = PackingRules(window=400, between_sentences=10**6, within_sentence=10**6)
    pieces = explode_pieces(
        pack(
            make_documents(
                spark,
                [(doc_id, generate_text(doc_id, 20 + doc_id)) for doc_id in range(60)],
            ),
            rules=rules,
        )
    ).collect()
    assert len(pieces) == 60 and len({piece.sequence_id for piece in pieces}) < 40


def test_handles_empty_input(spark):
    assert explode_pieces(pack(make_documents(spark, []))).collect() == []
