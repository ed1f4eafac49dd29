"""Filter out documents that are statistical outliers within their language and source.

Fixed thresholds do not generalize across sources, and the sample mean and covariance are skewed by the outliers they
are meant to detect. Each cohort therefore gets a minimum covariance determinant (MCD) estimate, and documents are
scored by their Mahalanobis distance from it.
"""

import string
from collections import Counter
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.llm.documents import (
    document_key,
    compute_text_metrics,
    split_by_possible_match,
)
from pitchside.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from pitchside.operators.joins import lookup_join

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_nonletters",
)

# Feature expressions, each mapped to a standard deviation floor that applies however uniform the cohort is.
# The arcsine square root transform stabilizes the variance of proportions.
COORDINATES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_nonletters / word_chars))": 0.05,
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NONLETTERS = (string.digits + string.punctuation).encode()
_SPACES_AND_UTF8_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base checks if it has fewer than `min_words` words, or over `max_repeat_percent` of them are in
    repeated trigrams. For the rest, an estimate is fitted on the most concentrated `support` fraction of each cohort,
    and documents are kept within the distance that covers the `confidence` fraction of normally distributed data.
    Sources with fewer than `min_cohort` such documents in a language are too small for their own covariance estimate
    and are pooled by language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    confidence: float = 0.999
    min_cohort: int = 30


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            pos
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for pos in (i, i + 1, i + 2)
        }
    )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute STATISTICS for a UTF-8 text. Blank lines are ignored, and only ASCII capitals and non-letters count."""

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - count_bytes(_SPACES_AND_UTF8_CONTINUATIONS),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_bytes(_CAPITALS),
        count_bytes(_NONLETTERS),
    )


def _cohort_key(*columns: str) -> Column:
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def _with_quality_scores(docs: DataFrame, rules: QualityRules) -> DataFrame:
    fields = ", ".join(f"{name} bigint" for name in STATISTICS)
    key_cols = (
        document_key(),
        _cohort_key("lang", "source").alias("own"),
        _cohort_key("lang").alias("pool"),
    )
    base_failed = F.expr(
        f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    metrics = materialize(
        compute_text_metrics(docs, text_statistics, fields, *key_cols).withColumn(
            "base_failed", base_failed
        )
    )

    cohort_sizes = materialize(metrics.filter("NOT base_failed").groupBy("own").count())
    features = lookup_join(metrics, cohort_sizes, ["own"], "left").selectExpr(
        "document.*",
        *STATISTICS,
        "base_failed",
        f"if(count >= {rules.min_cohort}, own, pool) AS cohort",
        f"if(base_failed, NULL, array({', '.join(COORDINATES)})) AS x",
    )
    features = materialize(features)
    vectors = features.filter("NOT base_failed").select("doc_id", "hash", "cohort", "x")
    estimates = fit_mcd(vectors, tuple(COORDINATES.values()), rules.support)

    distance = F.sqrt(squared_distance(len(COORDINATES)))
    max_distance = sqrt(chi_square_quantile(rules.confidence, len(COORDINATES)))
    scored = lookup_join(features, estimates, ["cohort"], "left").withColumn(
        "distance", F.round(distance, 6)
    )
    return scored.withColumn(
        "kept", F.expr(f"NOT base_failed AND distance <= {max_distance}")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return STATISTICS, `base_failed`, `kept` and `distance` per row of docs (`doc_id`, `text`, `lang`, `source`).

    Null and empty texts have no words and, like all documents that fail the base checks, get a null distance. Long
    texts are not truncated. A null language or source is treated as a regular value. Every row is evaluated, even with
    a null id. Duplicate rows get the same result, and a cohort of identical rows has no outliers. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _with_quality_scores(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_outliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Drop all rows of a document if `evaluate_quality` rejects any of them. All input columns are preserved."""
    rejected = materialize(
        _with_quality_scores(docs, rules)
        .filter("NOT kept")
        .selectExpr("struct(doc_id, hash) AS document")
    )
    unmatched, candidates = split_by_possible_match(docs, rejected)
    return unmatched.unionByName(
        candidates.join(rejected, "document", "left_anti")
    ).select("row.*")
