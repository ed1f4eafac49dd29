"""Tests for text statistics, robust covariance estimation and quality filtering against reference results."""

import re

import numpy as np
import pytest
from pytest import approx

from pitchside.files import materialize
from pitchside.llm.documents import read_corpus_table
from pitchside.llm.quality import drop_outliers, evaluate_quality, text_statistics
from pitchside.llm.queries import quality_outliers
from pitchside.llm.robust import chi_square_quantile, fit_mcd
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    to_sorted_tuples,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def _compute_base_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def _generate_tabular_text(seed: int) -> str:
    return generate_text(seed, 120).replace(" ", " | ")


def test_text_statistics_match_reference():
    crafted_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "l\nl\n \n \nl\r\nl",
        "#*$%&|<>@",
        generate_text(0, 90) * 2,
    ]
    for text in [*EDGE_CASE_TEXTS, *crafted_texts]:
        assert text_statistics((text or "").encode())[:5] == _compute_base_statistics(
            text
        )


def test_chi_square_quantiles_match_published_tables():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.75, 2), (0.975, 5), (0.999, 6)]
    ]
    assert actual == approx([3.841, 2.773, 12.833, 22.458], abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers(strained_spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([0, 0], covariance, 4000)
    # The outliers are plausible in each dimension separately but violate the correlation.
    contaminated = np.vstack([clean + 10, rng.normal([12, 8], 0.7, (1000, 2))])
    rows = [
        (cohort, x.tolist())
        for cohort, points in enumerate([clean, contaminated, np.ones((3, 2))])
        for x in points
    ]
    vectors_df = materialize(
        table(strained_spark, rows, "cohort bigint, x array<double>")
    )
    estimates = {
        row.cohort: (np.array(row.centre), np.reshape(row.whitening, (2, 2)))
        for row in fit_mcd(vectors_df, (0.01, 0.01)).collect()
    }
    assert np.linalg.inv(estimates[0][1].T @ estimates[0][1]) == approx(
        covariance, abs=0.1
    )
    assert estimates[2][1] == approx(np.eye(2) * 100)

    centre, whitening = estimates[1]
    assert centre == approx([10, 10], abs=0.1) and contaminated.mean(axis=0) != approx(
        [10, 10], abs=0.3
    )
    nearest_points = contaminated[
        np.argsort(np.linalg.norm((contaminated - centre) @ whitening.T, axis=1))[:3750]
    ]
    assert centre == approx(nearest_points.mean(axis=0), abs=0.01)


def test_outliers_are_detected_per_source(spark):
    rows = [(i, generate_text(i, 120), "en", "books") for i in range(60)]
    rows += [(100 + i, _generate_tabular_text(i), "en", "tables") for i in range(40)]
    outlier_texts = [
        _generate_tabular_text(99),
        generate_text(98, 120).upper(),
        generate_text(97, 120).replace(" ", "### "),
    ]
    rows += [(200 + i, text, "en", "books") for i, text in enumerate(outlier_texts)] + [
        (203, generate_text(96, 120), "en", "tables")
    ]
    results = evaluate_quality(make_documents(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {200, 201, 202, 203}


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(num_repeated: int) -> str:
        words = [f"w{i}" for i in range(100 - num_repeated)]
        return " ".join(words + words[:num_repeated])

    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        make_repetitive_text(25),
        make_repetitive_text(26),
    ]
    results = (
        evaluate_quality(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results] == [True, False, False, True]
    assert [row.distance is None and not row.kept for row in results] == [
        True,
        False,
        False,
        True,
    ]


def test_drop_outliers_handles_edge_cases_and_preserves_columns(strained_spark):
    valid_rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80), None, None),
        (3, generate_text(3, 60_000), "en", None),
    ]
    invalid_rows = [
        (1, "short"),
        (None, None, None, None),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    actual_df = drop_outliers(
        add_conflicting_columns(
            make_documents(strained_spark, valid_rows + invalid_rows)
        )
    )
    expected_df = add_conflicting_columns(make_documents(strained_spark, valid_rows))
    assert (actual_df.columns, to_sorted_tuples(actual_df.collect())) == (
        expected_df.columns,
        to_sorted_tuples(expected_df.collect()),
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_quality_filter_agrees_with_labels(spark, large_season):
    labelled_df = quality_outliers(spark, large_season).join(
        read_corpus_table(spark, large_season, "labels"), "doc_id"
    )
    retention_df = (
        labelled_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    retention_by_label = dict(retention_df.collect())
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.05
