"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations, product
from pathlib import Path
from threading import get_ident
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchside.files import materialize, new_scratch_path, scratch_scope
from pitchside.llm import lines as line_search
from pitchside.llm.documents import extract_terms
from pitchside.llm.lines import (
    are_similar,
    dedup_lines,
    drop_repeated_lines,
    compute_fingerprints,
    build_pigeonhole_masks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents,
    to_sorted_tuples,
    generate_text,
    table,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def _normalise_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def _compute_reference_simhash(line: str) -> int:
    hashes = [xxh64_intdigest(term, 42) for term in set(_normalise_line(line).split())]
    return sum(
        1 << bit
        for bit in range(63)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _deduplicate_by_brute_force(
    rows: list[tuple[int, str]], min_percent: int = 80
) -> dict[int, str]:
    """Deduplicate lines using edit similarity alone. Texts must be ASCII because DuckDB's levenshtein counts bytes."""
    lines = sorted(
        {_normalise_line(line) for _, text in rows for line in text.split("\n")}
    )
    similar_pairs_sql = """SELECT a, b FROM unnest($1) AS one(a), unnest($1) AS other(b)
        WHERE a < b AND 100 * levenshtein(a, b) <= (100 - $2) * greatest(length(a), length(b))"""
    component_by_line = find_connected_components(
        lines,
        duckdb.connect().execute(similar_pairs_sql, [lines, min_percent]).fetchall(),
    )
    seen, texts = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if (
                not _normalise_line(line)
                or component_by_line[_normalise_line(line)] not in seen
            ):
                retained_lines.append(line)
            seen.add(component_by_line[_normalise_line(line)])
        texts[doc_id] = "\n".join(retained_lines)
    return texts


def _generate_line_variants(seed: int) -> list[str]:
    """Generate a line and variants with words replaced, inserted, deleted or moved."""
    rng = random.Random(seed)
    words = generate_text(seed, 24).split()
    lines = [" ".join(words)]
    for _ in range(7):
        base_words = rng.choice(lines).split()
        start, end = sorted(rng.sample(range(len(base_words)), 2))
        reordered = base_words[:start] + base_words[end:] + base_words[start:end]
        edited = (
            base_words[:start]
            + rng.choice([[], ["new"], ["new", base_words[start]]])
            + base_words[start + 1 :]
        )
        lines.append(" ".join(rng.choice([reordered, edited])))
    return lines


def _generate_lines_with_shared_passage(n_lines: int) -> list[str]:
    """Generate dissimilar lines that share a passage, plus a near-duplicate of every tenth line."""
    long_words = [
        _normalise_line(generate_text(1000 + i, 4)).replace(" ", "")
        for i in range(6 * n_lines)
    ]
    lines = [
        " ".join([generate_text(0, 12), *long_words[i::n_lines]])
        for i in range(n_lines)
    ]
    return lines + [f"{line} again" for line in lines[::10]]


def _get_join_row_counts(plan, join_key: str) -> list[int]:
    """Return the output row count of each join on `join_key` in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _get_join_row_counts(plan.executedPlan(), join_key)
    if node_type.endswith("QueryStageExec"):
        return _get_join_row_counts(plan.plan(), join_key)
    if node_type.endswith("JoinExec") and join_key in plan.leftKeys().toString():
        return [plan.metrics().apply("numOutputRows").value()]
    return [
        n
        for i in range(plan.children().size())
        for n in _get_join_row_counts(plan.children().apply(i), join_key)
    ]


def test_extract_terms_returns_alphanumeric_runs(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("aZ9  _-.\t\né߷Ж字𝒜😀\u00a0", k=length % 40))
        for length in range(400)
    ]
    lines += ["aé " * 200_000, "字" * 200_000]
    df = table(spark, [(line,) for line in [None, *lines]], "line string").select(
        "line", extract_terms("line")
    )
    assert dict(df.collect()) == {None: None} | {
        line: _normalise_line(line).split() for line in lines
    }


def test_fingerprints_match_reference_simhash(spark):
    lines = [
        " ".join(f"w{i}" for i in range(n)) + " W0"
        for n in (1, 2, 3, 126, 127, 128, 511, 512, 3000)
    ]
    df = table(spark, [(line,) for line in lines], "line string").withColumn(
        "terms", extract_terms("line")
    )
    actual = {row.line: row.fingerprint for row in compute_fingerprints(df).collect()}
    assert actual == {line: _compute_reference_simhash(line) for line in lines}


def test_fingerprints_and_band_hashes_use_all_terms_at_every_length(spark):
    lines = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(1, 130)]
    df = compute_fingerprints(
        table(spark, [(line,) for line in lines], "line string").withColumn(
            "terms", extract_terms("line")
        )
    )
    df = df.selectExpr("*", "concat(sort_array(votes), sort_array(votes)) AS ring")
    reference_expr = "slice(sort_array(transform(votes, (vote, at) -> xxhash64(slice(ring, at + 1, 6)))), 1, 10)"
    actual = df.selectExpr(
        "line", "fingerprint", f"{line_search._band_hashes_expr()} = {reference_expr}"
    ).collect()
    assert sorted(actual) == sorted(
        (line, _compute_reference_simhash(line), True) for line in lines
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**3, 10**6, 10**11])
def test_fingerprints_within_hamming_threshold_match_under_at_least_one_mask(
    n_fingerprints,
):
    masks = build_pigeonhole_masks(3, n_fingerprints)
    assert all(2 ** mask.bit_count() >= n_fingerprints for mask in masks)
    for flipped_bits in combinations(range(0, 63, 2), 3):
        assert any(sum(1 << bit for bit in flipped_bits) & mask == 0 for mask in masks)


@pytest.mark.parametrize(("which", "max_bits"), [("odd", 3), ("sample", 6)])
def test_dedup_lines_matches_brute_force(seasons, which, max_bits):
    rng = random.Random(1)
    lines = [
        line for seed in range(25) for line in _generate_line_variants(seed)
    ] * 2 + ["", "---"] * 10
    rng.shuffle(lines)
    rows = [
        (1000 - start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    expected = _deduplicate_by_brute_force(rows)
    assert expected != _deduplicate_by_brute_force(rows, min_percent=100)
    actual_df = dedup_lines(make_documents(seasons[which][0], rows), max_bits).select(
        "row.doc_id", "text"
    )
    assert dict(actual_df.collect()) == expected


def test_detects_near_duplicates_with_single_term_edit_at_any_position(spark):
    rows = []
    for n_words, edit_type in product(
        (2, 3, 4, 5, 6, 7, 10, 11), ("replace", "add before", "add after")
    ):
        for pos in range(n_words):
            words = generate_text(len(rows), n_words).split()
            replacement = {
                "replace": f"x{words[pos]}",
                "add before": f"x {words[pos]}",
                "add after": f"{words[pos]} x",
            }[edit_type]
            rows.append(
                (
                    len(rows),
                    " ".join(words)
                    + "\n"
                    + " ".join([*words[:pos], replacement, *words[pos + 1 :]]),
                )
            )
    assert dict(
        dedup_lines(make_documents(spark, rows)).select("row.doc_id", "text").collect()
    ) == _deduplicate_by_brute_force(rows)


def test_recall_with_ten_percent_of_terms_replaced(spark):
    rng, rows = random.Random(2), []
    for i in range(60):
        words = generate_text(i, 20 + i % 3 * 10).split()
        replaced_positions = rng.sample(range(len(words)), len(words) // 10)
        variant = [
            f"new{pos}" if pos in replaced_positions else word
            for pos, word in enumerate(words)
        ]
        rows += [(i, " ".join(words)), (100 + i, " ".join(variant))]
    expected = {
        doc_id for doc_id, text in _deduplicate_by_brute_force(rows).items() if not text
    }
    actual = {
        row.row.doc_id
        for row in dedup_lines(make_documents(spark, rows)).collect()
        if row.n_removed
    }
    assert (
        len(expected) == 60
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_keeps_only_first_variant_of_boilerplate_line(strained_spark):
    boilerplate = generate_text(0, 400, line_words=400)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id + 1, 10)}\n{boilerplate} {boilerplate.split()[doc_id]}",
        )
        for doc_id in range(300)
    ]
    actual = dict(
        dedup_lines(make_documents(strained_spark, rows))
        .select("row.doc_id", "text")
        .collect()
    )
    assert actual == {
        doc_id: text if doc_id == 0 else text.split("\n")[0] for doc_id, text in rows
    }


def test_fast_paths_match_exact_edit_distance(spark):
    rng, rows = random.Random(3), []
    for seed in range(1500):
        words = generate_text(seed, rng.choice([1, 2, 5, 20, 60])).split()
        variant = list(words)
        # The corrupted words are synthetic test data.
        for _ in range(rng.randrange(len(words) // 2 + 2)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = rng.choice(
                [
                    [],
                    ["é字"],
                    [variant[pos]] * 2,
                    [f"{variant[pos]}𝒜"],
                    [rng.choice(words)],
                ]
            )
            variant = variant or ["x"]
        rows.append(tuple(rng.sample([" ".join(words), " ".join(variant)], 2)))
    pairs_df = table(spark, rows, "a string, b string")
    result_df = pairs_df.withColumn(
        "found", are_similar(pairs_df["a"], pairs_df["b"], 0.8)
    )
    comparison_df = result_df.selectExpr(
        "found", "5 * levenshtein(a, b) <= greatest(length(a), length(b))"
    )
    assert set(comparison_df.collect()) == {(True, True), (False, False)}


def test_fast_paths_accept_long_lines_with_scattered_edits(spark):
    rows = []
    for n_words in (100, 500, 2000, 8000):
        words = _normalise_line(generate_text(n_words, n_words)).split()
        variant = [
            word if pos % 20 else f"{word} added"
            for pos, word in enumerate(words)
            if pos % 30
        ]
        rows.append((n_words, " ".join(words), " ".join(variant)))
    pairs_df = table(spark, rows, "n_words int, a string, b string")
    result_df = pairs_df.select(
        "n_words", are_similar(pairs_df["a"], pairs_df["b"], 0.8, plainly=True)
    )
    assert dict(result_df.collect()) == {n_words: True for n_words, _, _ in rows}


def test_fast_paths_accept_lines_with_most_terms_misspelled(spark):
    rows = []
    for n_words in (100, 2000):
        words = [f"word{i}" for i in range(n_words)]
        # The misspellings are synthetic test data.
        rows.append((n_words, " ".join(words), " ".join(f"{word}é" for word in words)))
    pairs_df = table(spark, rows, "n_words int, a string, b string")
    result_df = pairs_df.select(
        "n_words", are_similar(pairs_df["a"], pairs_df["b"], 0.8, plainly=True)
    )
    assert dict(result_df.collect()) == {100: True, 2000: True}


def test_prunes_unrelated_lines_without_full_edit_distance(spark):
    texts = [
        _normalise_line(generate_text(i, 1000))[: (300, 3000)[i % 2]] for i in range(12)
    ]
    texts += [f"{texts[0][:150]}{texts[2][:150]}", f"{texts[4][150:]}{texts[0][150:]}"]
    lines_df = table(
        spark, list(enumerate(texts)), "node bigint, text string"
    ).selectExpr("*", "array(0L) AS signatures")
    ranked_df = lines_df.selectExpr(
        "0L AS signature", "node", "(1 AS count, node AS component) AS rank"
    )
    probes_df = ranked_df.withColumn("n_hosts", F.lit(len(texts)))
    test_thread_id = get_ident()
    original_distance_fits = line_search._distance_fits

    def always_match_stub(*columns):
        return (
            F.lit(True)
            if get_ident() == test_thread_id
            else original_distance_fits(*columns)
        )

    with patch.object(line_search, "_distance_fits", always_match_stub):
        assert (
            line_search._remaining_links(probes_df, ranked_df, lines_df, 0.8).collect()
            == []
        )


def test_edit_distance_bounds_hold_at_boundary(spark):
    rng, rows = random.Random(6), []
    for _ in range(3000):
        # The random strings are synthetic test data.
        alphabet = rng.choice(["ab ", "aé字𝒜 ", "abcdefghijkl  "])
        chars = rng.choices(alphabet, k=rng.choice([0, 1, 5, 40, 200]))
        variant = list(chars)
        for _ in range(rng.randrange(12)):
            pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            variant[pos : pos + rng.randrange(4)] = rng.choices(
                alphabet, k=rng.randrange(4)
            )
        rows.append(tuple(rng.sample(["".join(chars), "".join(variant)], 2)))
    a = F.col("a")
    b = F.col("b")
    distance = F.col("distance")
    derived_columns = {
        "distance": F.levenshtein(a, b),
        "a_terms": F.split(a, " "),
        "b_terms": F.split(b, " "),
    }
    result_df = materialize(
        table(spark, rows, "a string, b string").withColumns(derived_columns)
    ).select(
        line_search._ends_within_edit_limit(a, b, distance),
        line_search._terms_within_edit_limit(
            F.col("a_terms"), F.col("b_terms"), distance - 1
        ),
    )
    assert set(result_df.collect()) == {(True, False)}


def test_fast_paths_match_exact_edit_distance_with_repeated_anchors(spark):
    rng, rows = random.Random(5), []
    for _ in range(400):
        # The lines of repeated words are synthetic test data.
        runs = [
            (rng.choice(["la", "tralala", "é字", "hum𝒜"]), rng.randint(4, 15))
            for _ in range(rng.randint(1, 8))
        ]
        variant_runs = [
            (word if rng.random() < 0.8 else "other", n + rng.randint(-3, 3))
            for word, n in runs
        ]
        rows.append(
            tuple(
                " ".join(word for word, n in line for _ in range(n))
                for line in (runs, variant_runs)
            )
        )
    pairs_df = table(spark, rows, "a string, b string")
    result_df = pairs_df.withColumn(
        "found", are_similar(pairs_df["a"], pairs_df["b"], 0.8)
    )
    comparison_df = result_df.selectExpr(
        "found", "5 * levenshtein(a, b) <= greatest(length(a), length(b))"
    )
    assert set(comparison_df.collect()) == {(True, True), (False, False)}


def test_finds_all_duplicates_without_materializing_dissimilar_candidate_pairs(spark):
    rng = random.Random(4)
    words = sorted(set(_normalise_line(generate_text(0, 40)).split()))[:12]
    permutations = [rng.sample(words, len(words)) for _ in range(300)]
    permutations += [[perm[1], perm[0], *perm[2:]] for perm in permutations[::10]]
    rows = list(enumerate(map(" ".join, permutations)))
    test_thread_id, row_counts = get_ident(), []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if get_ident() == test_thread_id:
            row_counts.append(materialized_df.count())
        return materialized_df

    with patch("pitchside.llm.lines.materialize", materialize_spy):
        actual = dict(
            dedup_lines(make_documents(spark, rows))
            .select("row.doc_id", "text")
            .collect()
        )
    assert actual == _deduplicate_by_brute_force(rows) and "" in actual.values()
    assert max(row_counts) <= 20 * len(rows)


def test_lines_resolved_by_bucket_leaders_are_not_reranked(spark):
    resolved_lines = [
        f"{generate_text(i + 1, 20)}{suffix}"
        for i in range(50)
        for suffix in ("", " again")
    ]
    unresolved_lines = _generate_lines_with_shared_passage(60)
    rows = list(enumerate(resolved_lines + unresolved_lines))
    test_thread_id = get_ident()
    original_rank = line_search._ranked
    line_counts = []

    def rank_spy(*dfs):
        ranked_df = original_rank(*dfs)
        if get_ident() == test_thread_id:
            line_counts.append(ranked_df.select("node").distinct().count())
        return ranked_df

    with patch.object(line_search, "_ranked", rank_spy):
        actual = dict(
            dedup_lines(make_documents(spark, rows))
            .select("row.doc_id", "text")
            .collect()
        )
    assert actual == _deduplicate_by_brute_force(rows)
    assert line_counts[1] <= line_counts[0] - len(resolved_lines)


def test_join_emits_no_pairs_for_lines_sharing_only_a_passage(spark):
    rows = list(enumerate(_generate_lines_with_shared_passage(60)))
    test_thread_id = get_ident()
    original_find_edges = line_search._remaining_links
    recorded_counts = []

    def find_edges_spy(*args):
        edges_df = original_find_edges(*args)
        if get_ident() == test_thread_id:
            recorded_counts.append(
                (
                    len(edges_df.collect()),
                    _get_join_row_counts(
                        edges_df._jdf.queryExecution().executedPlan(), "tile1"
                    ),
                )
            )
        return edges_df

    with patch.object(line_search, "_remaining_links", find_edges_spy):
        actual = dict(
            drop_repeated_lines(make_documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
    assert actual == {
        doc_id: text
        for doc_id, text in _deduplicate_by_brute_force(rows).items()
        if text
    }
    [(n_edges, join_row_counts)] = recorded_counts
    assert join_row_counts == [n_edges]


def test_duplicates_sharing_rare_signature_are_merged_before_all_pairs_comparison(
    spark,
):
    rows = list(enumerate(_generate_lines_with_shared_passage(60)))
    test_thread_id = get_ident()
    original_merge = line_search._merged
    component_counts = []

    def merge_spy(*dfs):
        components_df = original_merge(*dfs)
        if get_ident() == test_thread_id:
            component_counts.append(
                components_df.select("component").distinct().count()
            )
        return components_df

    with patch.object(line_search, "_merged", merge_spy):
        actual = dict(
            dedup_lines(make_documents(spark, rows))
            .select("row.doc_id", "text")
            .collect()
        )
    assert actual == _deduplicate_by_brute_force(rows)
    n_after_leader_pass, n_after_head_pass, n_after_all_pairs = component_counts
    assert n_after_leader_pass > n_after_head_pass == n_after_all_pairs


def test_intermediate_tables_are_deleted_before_document_shuffle(spark):
    with scratch_scope(spark):
        deduped_df = dedup_lines(
            make_documents(spark, [(1, "one line"), (2, "One line!")])
        )
        assert len(list(Path(new_scratch_path(spark, "unused")).parent.iterdir())) == 1
        assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 1]


def test_handles_edge_case_rows(spark):
    long_line = generate_text(5, 20_000, line_words=20_000)
    cases = [
        (None, "Shared line!\nno id", "Shared line!\nno id"),
        (1, "SHARED   line\n\n***\nown\r\nOwn.", "\n***\nown\r"),
        (2, "twice\nshared, line", "twice"),
        (2, "twice\nshared, line", "twice"),
        (2, "same id", "same id"),
        (3, "shared line", ""),
        (4, long_line, long_line),
        (5, f"{long_line} {long_line.split()[0]}\nend", "end"),
        *[(doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)],
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    deduped_rows = (
        dedup_lines(docs_df)
        .select("row.doc_id", "row.text", "text", "n_lines", "n_removed")
        .collect()
    )
    assert to_sorted_tuples(row[:3] for row in deduped_rows) == to_sorted_tuples(cases)
    assert {row[0]: row[3:] for row in deduped_rows if row[0] in (1, 10, 11)} == {
        1: (5, 2),
        10: (0, 0),
        11: (1, 0),
    }

    expected_df = add_conflicting_columns(
        make_documents(
            spark, [(doc_id, text) for doc_id, _, text in cases if doc_id != 3]
        )
    )
    actual_df = drop_repeated_lines(docs_df)
    assert (actual_df.dtypes, to_sorted_tuples(actual_df.collect())) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df.collect()),
    )


def test_handles_empty_input(spark):
    assert (
        drop_repeated_lines(
            make_documents(spark, []).select("doc_id", "text")
        ).collect()
        == []
    )
