"""Test mixing targets against iterative redistribution, and sampled copy counts against repetition rates."""

from collections import Counter
from itertools import cycle
from math import floor, sqrt

import pytest
from pytest import approx
from xxhash import xxh64_intdigest

from pitchside.llm.documents import word_count
from pitchside.llm.mixing import (
    mix,
    repetition_rates,
    assign_round_robin_weights,
    with_calibrated_seeds,
)
from pitchside.llm.queries import seeded_rates, standard_rates, word_sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    add_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def compute_reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    remaining_budget = 1.5 * sum(sizes.values())
    targets = {}
    while True:
        budget_per_weight = remaining_budget / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("n_sources", [0, 1500])
def test_redistributes_excess_until_no_target_exceeds_its_cap(
    strained_spark, n_sources
):
    sizes = {"a": 10, "B": 1000, "": 0, "é": 300, "\uffff": 70, "😀": 5000, None: 900}
    sizes |= {f"site{i}": i**3 % 977 for i in range(n_sources)}
    sources_df = table(
        strained_spark, list(sizes.items()), "source string, source_size bigint"
    )
    rates = repetition_rates(
        assign_round_robin_weights(sources_df, [5, 2, 1])
    ).collect()
    assert {row.source: row.target for row in rates} == approx(
        compute_reference_targets(sizes)
    )
    assert all(
        row.rate <= 2 and row.rate * row.source_size == approx(row.target)
        for row in rates
    )


def test_sources_without_positive_weight_get_zero_rate_even_if_budget_is_unmet(spark):
    rows = [("a", 10, 1.0), ("b", 100, 0.0), ("c", 100, None), ("d", 100, -1.0)]
    rates_df = repetition_rates(
        table(spark, rows, "source string, source_size bigint, weight double")
    )
    assert dict(rates_df.select("source", "rate").collect()) == {
        "a": 2,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_fractional_part_of_rate_is_probability_of_extra_copy(spark, strained_spark):
    rates = {"0": 0.0, "1": 0.3, "2": 1.75, "3": 4.5}
    n_docs = 10_000

    def count_copies(session, n_partitions: int, seed: int) -> Counter:
        docs_df = session.range(0, 5 * n_docs, 1, n_partitions).selectExpr(
            "id AS doc_id", "string(id % 5) AS source"
        )
        rows = [(source, n_docs, rate * n_docs, rate) for source, rate in rates.items()]
        rates_df = table(
            session,
            rows,
            "source string, source_size bigint, target double, rate double",
        )
        return Counter(mix(docs_df, rates_df, seed).collect())

    copy_counts = count_copies(spark, 2, seed=0)
    assert {row.source for row in copy_counts} == {"1", "2", "3"}
    for source, rate in rates.items():
        counts = [count for row, count in copy_counts.items() if row.source == source]
        assert set(counts) <= {floor(rate), floor(rate) + 1}
        assert sum(counts) == approx(rate * n_docs, abs=2 * sqrt(n_docs))
    assert (
        count_copies(strained_spark, 7, seed=0)
        == copy_counts
        != count_copies(spark, 2, seed=1)
    )


def _hash_to_unit_interval(doc_id: int, seed: int) -> float:
    return (
        xxh64_intdigest(
            seed.to_bytes(4, "little"),
            xxh64_intdigest(doc_id.to_bytes(8, "little"), 42),
        )
        / 2**64
    )


def test_resamples_only_sources_that_miss_their_target(strained_spark):
    # One document makes up half of each small source; the null source has many equally sized documents.
    sources = {
        f"site{site}": {100 * site + i: 10 if i else 400 for i in range(41)}
        for site in range(20)
    }
    sources[None] = dict.fromkeys(range(10_000, 30_000), 10)
    targets, initial_totals, expected = {}, {}, {}
    for source, doc_sizes in sources.items():
        target = targets[source] = 0.8 * sum(doc_sizes.values())
        totals = [
            sum(
                size
                for doc_id, size in doc_sizes.items()
                if _hash_to_unit_interval(doc_id, seed) < 0.8
            )
            for seed in range(32)
        ]
        errors = [max(abs(total - target), 0.02 * target) for total in totals]
        initial_totals[source], expected[source] = (
            totals[0],
            totals[errors.index(min(errors))],
        )
    assert (
        initial_totals != approx(targets, rel=0.4)
        and initial_totals[None] == expected[None]
    )

    rows = [
        (doc_id, source, size)
        for source, doc_sizes in sources.items()
        for doc_id, size in doc_sizes.items()
    ]
    doc_sizes_df = table(
        strained_spark, rows, "doc_id bigint, source string, size bigint"
    )
    source_sizes_df = (
        doc_sizes_df.groupBy("source").sum("size").toDF("source", "source_size")
    )
    rates_df = with_calibrated_seeds(
        source_sizes_df.selectExpr("*", "0.8D * source_size AS target", "0.8D AS rate"),
        doc_sizes_df,
    )
    assert (
        dict(mix(doc_sizes_df, rates_df).groupBy("source").sum("size").collect())
        == expected
        == approx(targets, rel=0.1)
    )


def test_edge_case_rows_are_sized_and_emitted_unchanged(strained_spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "no id"),
        (2, "long " * 100_000),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = add_conflicting_columns(
        make_documents(strained_spark, [(*row, None, None) for row in rows])
    )
    rates_df = standard_rates(docs_df, word_count())
    total_words = sum(len(split_words(text)) for _, text in rows)
    assert rates_df.collect() == [(None, total_words, 1.5 * total_words, 1.5)]
    mixed_df = mix(docs_df, rates_df)
    input_counts = Counter(docs_df.collect())
    output_counts = Counter(mixed_df.collect())
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and output_counts.keys() == input_counts.keys()
    )
    assert {output_counts[row] / count for row, count in input_counts.items()} == {1, 2}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_returns_no_rows_when_corpus_has_no_words(spark, rows):
    docs_df = make_documents(spark, rows)
    assert mix(docs_df, standard_rates(docs_df, word_count())).collect() == []
    assert mix(docs_df, seeded_rates(word_sizes(docs_df))).collect() == []
