"""Test the CRF against brute-force enumeration, and its spans and scores on held-out texts. The insults are synthetic."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from pitchside.llm.crf import SpanTagger, forward_backward
from pitchside.llm.documents import read_corpus_table
from pitchside.llm.queries import toxic_spans
from pitchside.llm.toxicity import (
    find_toxic_terms,
    fit_tagger,
    label_tokens,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    to_sorted_tuples,
    generate_text,
    table,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

_INSULTS = ["grolch", "snyrx", "wäxnit"]
_LABELS_SCHEMA = "doc_id bigint, toxic int"


def _generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 10 + seed % 30)} {_INSULTS[seed % 3]}, {generate_text(-seed, 20)}"


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 2, 8, 1, 7]
    transition_weight = 1.3
    scores = rng.normal(scale=2, size=sum(lengths))
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    token_marginals = []
    pair_marginals = []
    log_normaliser = 0
    for sequence_scores in np.split(scores, np.cumsum(lengths[:-1])):
        taggings = np.array(list(product([0, 1], repeat=len(sequence_scores))))
        in_span_transitions = taggings[:, :-1] * taggings[:, 1:]
        weights = np.exp(
            taggings @ sequence_scores
            + transition_weight * in_span_transitions.sum(axis=1)
        )
        token_marginals += list(weights @ taggings / weights.sum())
        pair_marginals += [*(weights @ in_span_transitions / weights.sum()), 0]
        log_normaliser += np.log(weights.sum())
    actual = forward_backward(scores, is_first, transition_weight)
    assert list(actual.inside) == approx(token_marginals) and list(
        actual.both
    ) == approx(pair_marginals[:-1])
    assert actual.log_normaliser == approx(log_normaliser)


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    scores = np.repeat([-1e3, 1e3, -1e3], 300_000)
    token_marginals = forward_backward(scores, np.arange(len(scores)) == 0, 5.0).inside
    assert np.allclose(token_marginals, scores > 0, atol=1e-6)


def test_tagger_flags_words_only_within_labelled_phrase():
    sequences, tags = [], []
    for seed in range(300):
        phrase = [["sour", "turnip"], ["sour"], ["turnip"]][seed % 3]
        sequences.append(
            [
                *generate_text(seed, 4).lower().split(),
                *phrase,
                *generate_text(-seed, 4).lower().split(),
            ]
        )
        tags += [False] * 4 + [len(phrase) == 2] * len(phrase) + [False] * 4
    tagger = SpanTagger.fit(sequences, np.array(tags))
    actual = tagger.marginals(
        [
            ["a", "sour", "turnip", "b"],
            [],
            ["a", "sour", "b", "turnip", "b", "sour"],
            ["turnip"],
        ]
    )
    assert [list(np.flatnonzero(marginals >= 0.5)) for marginals in actual] == [
        [1, 2],
        [],
        [],
        [],
    ]


def test_toxic_terms_exclude_benign_words_from_duplicated_text(strained_spark):
    rows = [(_generate_toxic_text(seed), True) for seed in range(1, 40)] + [
        (generate_text(seed, 200), False) for seed in range(100, 300)
    ]
    rows += [(f"{_generate_toxic_text(1)} {i}", True) for i in range(300)]
    toxic_terms_df = find_toxic_terms(
        table(strained_spark, rows, "text string, toxic boolean")
    )
    assert {row.term for row in toxic_terms_df.collect()} == set(_INSULTS)


def test_spans_locate_insults_in_edge_case_rows(strained_spark):
    train_rows = [
        (
            doc_id,
            (
                _generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(1, 200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in train_rows] + [
        (4, 1),
        (8, 0),
        (5, None),
        (None, 1),
        (300, 1),
        (999, 1),
    ]
    train_df = add_conflicting_columns(
        make_documents(
            strained_spark, [*train_rows, train_rows[3], (300, None), (None, "no id")]
        )
    )
    tagger = fit_tagger(
        label_tokens(train_df, table(strained_spark, labels, _LABELS_SCHEMA))
    )

    long_text = generate_text(1000, 100_000)
    toxic_texts = {
        -1: "İ😀é (GROLCH), then\nWäxnit snyrx!",
        -2: f"{long_text} snyrx",
        None: "grolch",
    }
    rows = [
        *toxic_texts.items(),
        (-1, toxic_texts[-1]),
        (-3, long_text),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    results = score_toxicity(
        add_conflicting_columns(make_documents(strained_spark, rows)), tagger
    ).collect()
    assert to_sorted_tuples(row[:3:2] for row in results) == to_sorted_tuples(
        (doc_id, int(doc_id in toxic_texts)) for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and bool(row.spans) == row.predicted for row in results
    )
    span_texts = {
        row.doc_id: [
            toxic_texts[row.doc_id][span.start : span.end] for span in row.spans
        ]
        for row in results
    }
    assert [span_texts[doc_id] for doc_id in toxic_texts] == [
        ["GROLCH", "Wäxnit snyrx"],
        ["snyrx"],
        ["grolch"],
    ]


def test_predicts_no_spans_without_valid_toxic_examples(spark):
    edge_case_examples = [
        (["grolch"], [True, True]),
        (["grolch", None], [True, True]),
        (None, None),
        ([], []),
        (["a"], [False]),
    ]
    docs_df = make_documents(spark, [(1, "grolch")])
    empty_examples_df = label_tokens(
        make_documents(spark, []), table(spark, [], _LABELS_SCHEMA)
    )
    for examples_df in (
        empty_examples_df,
        table(spark, edge_case_examples, "tokens array<string>, tags array<boolean>"),
    ):
        tagger = fit_tagger(examples_df)
        assert score_toxicity(docs_df, tagger).collect() == [(1, 0.0, 0, [])]
    assert score_toxicity(docs_df.limit(0), tagger).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, large_season):
    labelled_df = toxic_spans(spark, large_season).join(
        read_corpus_table(spark, large_season, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    # About one in sixteen documents labelled toxic has no distinguishing term, which limits recall.
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_season, new_folder):
    flipped_dir = new_folder()
    read_corpus_table(spark, sample_season, "documents").write.parquet(
        f"{flipped_dir}/documents.parquet"
    )
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_corpus_table(spark, sample_season, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels_df.write.parquet(f"{flipped_dir}/labels.parquet")
    expected, actual = [
        toxic_spans(spark, str(data_dir)).orderBy("doc_id").toArrow()
        for data_dir in (sample_season, flipped_dir)
    ]
    assert actual["score"].to_pylist() == approx(expected["score"].to_pylist())
