"""End-to-end tests for the corpus pipeline, in which each stage consumes the previous stage's output."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from pitchside.files import materialize, new_scratch_path, scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    unpack_token_ids,
    encode_with_library_tokenizer,
    generate_text,
    add_conflicting_columns,
)


@pytest.mark.side_by_side
def test_each_stage_produces_expected_output(spark):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(80)}
    dirty_docs = {
        100: "too short",
        101: generate_text(101, 200).replace(" ", "$$$ "),
        102: clean_docs[0],
        103: f"{generate_text(103, 200)}\n{clean_docs[1].splitlines()[0]}",
        # Same words with different line breaks: passes line deduplication, but is then dropped as a near-duplicate.
        104: clean_docs[2].replace("\n", " "),
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2])
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    stage_dfs = [add_conflicting_columns(make_documents(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    quality_filtered, line_deduped, doc_deduped, mixed, pieces = [
        df.collect() for df in stage_dfs[1:]
    ]
    assert sorted(row.doc_id for row in quality_filtered) == [
        *clean_docs,
        102,
        103,
        104,
    ]
    assert {row.doc_id: row.text for row in line_deduped} == clean_docs | {
        103: generate_text(103, 200),
        104: dirty_docs[104],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == [*clean_docs, 103]
    assert set(mixed) <= set(doc_deduped) and {
        count for row, count in Counter(mixed).items() if row.source == "a"
    } == {2}
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    packed_tokens = [
        token for piece in pieces for token in unpack_token_ids(piece.token_ids)
    ]
    assert packed_tokens == [
        token
        for row in sorted(mixed)
        for token in [*encode_with_library_tokenizer(row.text), 1]
    ]


@pytest.mark.side_by_side
def test_fully_removes_near_duplicate_documents_with_a_few_edited_lines(spark):
    originals, near_duplicates = {}, {}
    for doc_id, line_words in enumerate(range(10, 41)):
        originals[doc_id] = generate_text(doc_id, 8 * line_words, line_words)
        lines = [line.split() for line in originals[doc_id].split("\n")]
        for line_index in (1, 4, 6):
            lines[line_index][(3 * doc_id + line_index) % line_words] = "other"
        near_duplicates[100 + doc_id] = "\n".join(map(" ".join, lines))
    line_deduped_df = corpus_pipeline.line_dedup(
        spark, make_documents(spark, list((originals | near_duplicates).items())), ""
    )
    doc_deduped_df = corpus_pipeline.simhash_near_dedup(
        spark, materialize(line_deduped_df), ""
    )
    assert {row.doc_id: row.text for row in doc_deduped_df.collect()} == originals


@pytest.mark.side_by_side
def test_all_stages_handle_edge_case_rows(spark, new_folder):
    valid_rows = [
        (None, generate_text(1, 80), None, None),
        (2, generate_text(2, 80), None, None),
        (3, generate_text(3, 30_000), None, None),
    ]
    data_dir = new_folder()
    docs_df = add_conflicting_columns(
        make_documents(
            spark, [*valid_rows, *valid_rows, *enumerate(EDGE_CASE_TEXTS, 10)]
        )
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(data_dir)).collect()
    expected = {
        row[0]: len(encode_with_library_tokenizer(row[1])) + 1 for row in valid_rows
    }
    assert {piece.doc_id: piece.doc_tokens for piece in pieces} == expected
    assert {piece["copy"] for piece in pieces} <= {0, 1}


@pytest.mark.side_by_side
def test_only_final_stage_output_remains_on_disk(spark, new_folder):
    data_dir = new_folder()
    make_documents(
        spark, [(doc_id, generate_text(doc_id, 80)) for doc_id in range(3)]
    ).write.parquet(f"{data_dir}/documents.parquet")
    with scratch_scope(spark):
        pieces_df = corpus_pipeline.run(spark, str(data_dir))
        scratch_files = Path(new_scratch_path(spark, "unused")).parent.rglob(
            "*.parquet"
        )
        assert {path.as_uri() for path in scratch_files} == set(pieces_df.inputFiles())
        assert {piece.doc_id for piece in pieces_df.collect()} == {0, 1, 2}


def test_cli_handles_empty_input(spark, new_folder):
    data_dir = new_folder()
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main([str(data_dir), f"{data_dir}/packed"])
    assert (
        spark.read.parquet(f"{data_dir}/packed").select("doc_id", "token_ids").collect()
        == []
    )
