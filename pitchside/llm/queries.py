"""Queries that run the operators with production settings on the full tables in a directory.

Each query returns a compact summary of the operator's output. Call the operator directly to get the texts or files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.files import materialize, new_scratch_path
from pitchside.llm.documents import read_corpus_table, word_count
from pitchside.llm.embeddings import find_near_duplicate_vectors
from pitchside.llm.lines import dedup_lines
from pitchside.llm.mixing import (
    mix,
    repetition_rates,
    source_sizes,
    assign_round_robin_weights,
    with_calibrated_seeds,
    with_rate,
)
from pitchside.llm.packing import pack, explode_pieces
from pitchside.llm.quality import STATISTICS, evaluate_quality
from pitchside.llm.records import read_records, write_records
from pitchside.llm.simhash import near_duplicate_groups
from pitchside.llm.toxicity import fit_tagger, label_tokens, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def standard_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute the standard mix rates: round-robin SOURCE_WEIGHTS, 150% of the corpus size, and at most 2x per source."""
    return repetition_rates(
        assign_round_robin_weights(source_sizes(docs, size), SOURCE_WEIGHTS),
        volume=1.5,
        max_rate=2.0,
    )


def word_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words, materialized so that words are counted only once."""
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def seeded_rates(doc_sizes: DataFrame) -> DataFrame:
    """Compute the standard rates from `word_sizes`, each with a sampling seed calibrated to its source's target."""
    return with_calibrated_seeds(standard_rates(doc_sizes, F.col("size")), doc_sizes)


def checksummed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, each with the CRC-32 of its token ids."""
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "token_ids",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    scored = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "distance", *STATISTICS[5:]
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and return each one's position, length and checksum."""
    output_dir = new_scratch_path(spark, "records")
    write_records(read_corpus_table(spark, data_dir, "documents"), output_dir, end_id=0)
    return read_records(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
        "shard",
        "record_no",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select("row.doc_id", "text", "n_lines", "n_removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    doc_sizes = word_sizes(read_corpus_table(spark, data_dir, "documents"))
    rates = seeded_rates(doc_sizes)
    # Add a zero-count row for every document so that unsampled documents also appear in the output.
    occurrences = (
        mix(doc_sizes, rates)
        .withColumn("emitted", F.lit(1))
        .union(doc_sizes.withColumn("emitted", F.lit(0)))
    )
    copy_counts = occurrences.groupBy(*doc_sizes.columns).agg(
        F.sum("emitted").alias("copies")
    )
    return with_rate(copy_counts, rates).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "row.size * row.copies AS taken",
        "row.source",
        "row.copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group, linking at Hamming distance <= 2."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return checksummed_pieces(
        pack(read_corpus_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. One fifth of the labels is held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    tagger = fit_tagger(
        label_tokens(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95 and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
