"""From raw documents to packed training sequences, with the operators of `pitchside.llm`.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns. See the operator
docstrings for the handling of nulls, empty and long texts, ties and duplicate rows. Empty input produces empty output.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchside.files import clean_up_shuffle_files, new_scratch_path, scratch_scope
from pitchside.llm.documents import read_corpus_table
from pitchside.llm.lines import drop_repeated_lines
from pitchside.llm.mixing import mix
from pitchside.llm.packing import pack
from pitchside.llm.quality import drop_outliers
from pitchside.llm.queries import checksummed_pieces, seeded_rates, word_sizes
from pitchside.llm.simhash import drop_near_duplicates
from pitchside.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_outliers(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of SimHash fingerprints linked by a Hamming distance of at most 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to approximate the target source weights. Duplicates keep the same id."""
    return mix(docs, seeded_rates(word_sizes(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Return one row per piece; `token_ids` concatenate in offset order."""
    return checksummed_pieces(pack(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first `n_stages` stages. Each stage's intermediate input is deleted when its scratch scope exits."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[n_stages - 1]
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir).write.parquet(
            path
        )
    result = spark.read.parquet(path)
    clean_up_shuffle_files(result)
    return result


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each output stays in shared storage until the next is written."""
    return _run_stages(spark, sf_dir, len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and remove its scratch tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
