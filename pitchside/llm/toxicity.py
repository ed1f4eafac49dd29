"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The CRF is trained on token-level labels. If only document-level labels are available, derive them with `label_tokens`:

    tagger = fit_tagger(label_tokens(docs, labels))
    scored = score_toxicity(docs, tagger)

Tokens are lower-cased alphanumeric sequences. Scores depend only on the document text.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from pitchside.files import materialize
from pitchside.llm.batches import slice_text_batches
from pitchside.llm.bloom import BlockedBloomFilter
from pitchside.llm.crf import SpanTagger
from pitchside.llm.documents import explode_keyed, extract_terms
from pitchside.llm.storage import share
from pitchside.operators.joins import lookup_join

MAX_SEGMENTS = 40_000
SEGMENT_TOKENS = 16

_TOKEN = re.compile(r"[^\W_]+")
_BYTES_PER_TOKEN = 6
_SEGMENT = pa.schema({"tokens": pa.list_(pa.string()), "tags": pa.list_(pa.bool_())})
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()})
_SCORE = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "spans": pa.list_(_SPAN)}
)


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in batch["text"].cast(pa.binary()).tolist()
    ]


def _lower_preserving_offsets(text: str) -> str:
    """Lower-case text without shifting offsets. Only the dotted capital I would expand to two code points."""
    return text.replace("İ", "i").lower()


def find_toxic_terms(
    labelled: DataFrame, min_precision: float = 0.9, min_share: float = 0.08
) -> DataFrame:
    """Return each toxic `term` in labelled texts (`text`, `toxic`) with its toxic document frequency, `n_toxic`.

    A term is a candidate if it occurs in at least two toxic texts and at least `min_precision` of the texts containing
    it are toxic. Rare, harmless words in a duplicated toxic text also pass this check, so each toxic text distributes
    one unit of attribution across its candidates, weighted by squared frequency. A candidate is kept if it ranks first
    in any text or its mean attribution is at least `min_share`.
    """

    def explode_terms(texts: DataFrame, key: Column) -> DataFrame:
        return explode_keyed(
            texts, key, F.array_distinct(extract_terms("text"))
        ).selectExpr("key", "value AS term")

    by_term = explode_terms(labelled, F.col("toxic")).groupBy("term")
    counts = by_term.agg(F.count_if("key").alias("n_toxic"), F.count("*").alias("n"))
    candidates = materialize(
        counts.where(f"n_toxic >= 2 AND n_toxic >= {min_precision} * n")
    )
    text_window = Window.partitionBy("key")
    rank_window = text_window.orderBy(F.desc(F.expr("n_toxic / (n + 2)")), "term")
    matches = lookup_join(
        explode_terms(labelled.where("toxic"), F.xxhash64("text")), candidates, ["term"]
    ).distinct()
    weight = F.pow("n_toxic", 2)
    matches = matches.withColumn("blame", weight / F.sum(weight).over(text_window))
    matches = matches.withColumn("rank", F.row_number().over(rank_window))
    terms = matches.groupBy("term", "n_toxic").agg(
        F.expr(f"min(rank) = 1 OR avg(blame) >= {min_share} AS stays")
    )
    return terms.where("stays").drop("stays")


def _sample_segments(
    text: str, is_toxic: bool, term_rates: dict[str, float], clean_rate: float
) -> Iterator[dict]:
    """Sample segments by hash. In toxic texts, only segments with a toxic term are reliable enough for training."""
    tokens = _TOKEN.findall(_lower_preserving_offsets(text))
    for start in range(0, len(tokens), SEGMENT_TOKENS):
        segment = tokens[start : start + SEGMENT_TOKENS]
        sample_rate = (
            max(term_rates.get(token, 0) for token in segment)
            if is_toxic
            else clean_rate
        )
        if xxh64_intdigest(" ".join(segment).encode()) < sample_rate * 2**64:
            yield {
                "tokens": segment,
                "tags": [is_toxic and token in term_rates for token in segment],
            }


def label_tokens(
    docs: DataFrame, labels: DataFrame, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """Sample about `max_segments` training segments (`tokens`, `tags`) from docs and labels (`doc_id`, `toxic`).

    `find_toxic_terms` runs over all labelled documents, and its terms are tagged in toxic documents only. Half of the
    sample is clean. The other half is split evenly across the toxic terms, prioritising the most frequent.

    Null labels and labels without an id or matching document are ignored. Any positive label makes a document toxic.
    """
    targets = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        F.expr("bigint(doc_id) AS doc_id")
    )
    targets = materialize(targets.agg(F.expr("max(int(toxic)) > 0 AS toxic")))
    texts = BlockedBloomFilter.of(targets, "doc_id").possible_hits(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    # Labels grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    labelled = materialize(
        texts.join(targets.hint("shuffle_hash"), "doc_id").select("text", "toxic")
    )

    per_class = max_segments // 2
    toxic_terms = materialize(
        find_toxic_terms(labelled).orderBy(F.desc("n_toxic"), "term").limit(per_class)
    ).collect()
    term_rates = {
        term: per_class / len(toxic_terms) / n_toxic for term, n_toxic in toxic_terms
    }
    clean_bytes = (
        labelled.where("NOT toxic").agg(F.sum(F.octet_length("text"))).first()[0] or 1
    )
    clean_rate = per_class * SEGMENT_TOKENS * _BYTES_PER_TOKEN / clean_bytes

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pairs = zip(_decode_texts(batch), batch["toxic"].tolist())
            segments = [
                segment
                for pair in pairs
                for segment in _sample_segments(*pair, term_rates, clean_rate)
            ]
            yield pa.RecordBatch.from_pylist(segments, _SEGMENT)

    return labelled.mapInArrow(sample_partition, from_arrow_schema(_SEGMENT))


def fit_tagger(
    labelled_tokens: DataFrame, max_segments: int = MAX_SEGMENTS
) -> SpanTagger:
    """Fit the CRF on rows of lower-cased `tokens` and boolean `tags`.

    Rows are split into segments of SEGMENT_TOKENS tokens. At most `max_segments` distinct segments are sampled by hash
    and collected to the driver, which bounds training cost and model size. Rows with nulls or mismatched token and tag
    counts are ignored. A model trained without toxic tokens detects no spans.
    """
    is_valid = "size(tags) > 0 AND forall(arrays_zip(tokens, tags), it -> isnotnull(it.tokens) AND isnotnull(it.tags))"
    slices = ", ".join(
        f"slice({name}, at, {SEGMENT_TOKENS}) AS {name}" for name in ("tokens", "tags")
    )
    segment_expr = f"inline(transform(sequence(1, size(tags), {SEGMENT_TOKENS}), at -> ({slices})))"
    segments = labelled_tokens.where(is_valid).selectExpr(segment_expr).distinct()
    sort_key = F.xxhash64("tokens", "tags")
    sample = (
        materialize(segments.orderBy(sort_key).limit(max_segments))
        .orderBy(sort_key)
        .toArrow()
    )
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return SpanTagger.fit(list(sample["tokens"].to_numpy()), tags)


def _extract_spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Return spans of consecutive tokens with marginal probability >= 0.5, each with its maximum marginal."""
    boundaries = np.flatnonzero(
        np.diff(marginals >= 0.5, prepend=False, append=False)
    ).reshape(-1, 2)
    offsets = [token.span() for token in _TOKEN.finditer(text)]
    return [
        {
            "start": offsets[start][0],
            "end": offsets[stop - 1][1],
            "probability": round(marginals[start:stop].max(), 9),
        }
        for start, stop in boundaries
    ]


def _score_text(text: str, marginals: np.ndarray) -> dict:
    max_marginal = marginals.max(initial=0)
    spans = _extract_spans(text, marginals) if max_marginal >= 0.5 else []
    score = (
        1 - np.prod([1 - span["probability"] for span in spans])
        if spans
        else max_marginal
    )
    return {"score": round(float(score), 9), "spans": spans}


def score_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5) and the toxic `spans` for each row of docs.

    Each span has a `start` and an exclusive `end` (zero-based code point offsets) and a `probability`. The score is
    the probability that at least one span is toxic, or the maximum marginal if there are no spans, so document length
    alone does not increase it.

    Null and empty texts score 0, and long texts are not truncated. Rows are scored independently, including duplicates
    and rows without an id. Other columns are ignored, and empty input returns an empty result.
    """
    shared_tagger = share(docs.sparkSession, tagger)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = [_lower_preserving_offsets(text) for text in _decode_texts(batch)]
            results = map(
                _score_text,
                texts,
                shared_tagger.value.marginals([_TOKEN.findall(text) for text in texts]),
            )
            scored = [
                {"doc_id": doc_id, **result}
                for doc_id, result in zip(batch["doc_id"].tolist(), results)
            ]
            yield pa.RecordBatch.from_pylist(scored, _SCORE)

    scores = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        score_partition, from_arrow_schema(_SCORE)
    )
    return scores.selectExpr(
        "doc_id", "score", "int(score >= 0.5) AS predicted", "spans"
    )
