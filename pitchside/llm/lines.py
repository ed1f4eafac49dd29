"""Remove exact and near-duplicate lines across a corpus. No Python runs on the executors.

A line is normalised to its lower-cased terms, joined by spaces. Two lines are candidates if the SimHash fingerprints
of their term sets differ in at most `max_bits` bits, or if they share a frame or band hash. Frames and bands are
needed because one changed term flips too many fingerprint bits in a short line. Candidates are linked if their edit
similarity (1 - Levenshtein distance / greater length) is at least `min_similarity`. The first occurrence in each
connected component is kept.

Candidate generation runs on hashes. Text is fetched only for the few lines that have a candidate, and the documents
themselves are shuffled once, to join them to the line numbers to keep. Candidates are verified in the join condition,
so lines and links are written to disk, but the full set of candidate pairs never is.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations, count, product
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.files import (
    materialize,
    clean_up_shuffle_files,
    new_scratch_path,
    scratch_scope,
)
from pitchside.functions.parsing import bind_once
from pitchside.llm.bloom import BlockedBloomFilter
from pitchside.llm.buckets import find_hamming_pairs
from pitchside.llm.documents import (
    TERM_PATTERN,
    document_key,
    explode_keyed,
    extract_terms,
    row_struct,
)
from pitchside.operators.components import among_neighbours, connected_components
from pitchside.operators.joins import lookup_join, semi_join
from pitchside.operators.pairs import join_node_values

# The sign bit is left unset so that seven 9-bit counters can be packed into one long and summed in parallel.
FINGERPRINT_BITS = 63

_COUNTER_BITS = 9
_TALLY_BITS = 3
_TALLY_VOTES = 2**_TALLY_BITS - 1
_BLOCK_VOTES = 2 * _TALLY_VOTES
_COMPILED_VOTES = 7 * _BLOCK_VOTES
# Extra join key bits beyond log2(number of fingerprints), so that most buckets hold a single fingerprint.
_SPARE_KEY_BITS = 3
_FRAME_PARTS = 3
# Shorter bands would match many lines that share only a passage or the most frequent terms.
_BAND_TERMS = 6
_BANDS = 10
# Each mask shuffles all fingerprints, so the batch size bounds the peak disk usage of the search.
_MASKS_PER_BATCH = 10
# For signatures with at most this many lines, linking to the head saves too few comparisons to justify computing the
# exact edit distance.
_FEW_LINES = 16
_TILE_LINES = 256
_PIECE_CHARS = 24
_ANCHOR_CHARS = 10
_MAX_PIECES = 64
# A piece that misses more than this many anchors is treated as fully rewritten, which bounds the time spent on it.
_MAX_MISSED_ANCHORS = 8
# Up to this length, the exact edit distance of two dissimilar lines costs little more than the fast-path checks.
_SHORT_CHARS = 1500
_END_MARGIN_CHARS = 4


def _explode_lines(keyed_texts: DataFrame) -> DataFrame:
    return explode_keyed(keyed_texts, F.col("document"), F.split("text", "\n")).toDF(
        "document", "line_no", "line"
    )


def _map_vote_positions(element_expr: Callable[[int | str], str]) -> str:
    """Return SQL for the array of `element_expr(index)` over every index of `votes`.

    Spark interprets lambdas but generates code for other expressions, so the leading indices, which cover most lines
    entirely, are unrolled in blocks.
    """
    starts = range(0, _COMPILED_VOTES, _BLOCK_VOTES)
    blocks = {
        start: f"array({', '.join(map(element_expr, range(start, start + _BLOCK_VOTES)))})"
        for start in starts
    }
    blocks[_COMPILED_VOTES] = (
        f"transform(sequence({_COMPILED_VOTES}, size(votes) - 1), at -> {element_expr('at')})"
    )
    guarded_blocks = ", ".join(
        f"if(size(votes) > {start}, {block}, array())"
        for start, block in blocks.items()
    )
    return f"slice(concat({guarded_blocks}), 1, size(votes))"


def _counter_low_bit_mask(counter_bits: int) -> int:
    return (2**FINGERPRINT_BITS - 1) // (2**counter_bits - 1)


def _tally_expr(bit: int, start: int | str) -> str:
    """Return SQL that counts every third bit, starting at `bit`, over the seven votes from index `start`."""
    votes = [
        f"coalesce(get(votes, {start} + {offset}), 0L)"
        for offset in range(_TALLY_VOTES)
    ]
    return " + ".join(
        f"(shiftright({vote}, {bit}) & {_counter_low_bit_mask(_TALLY_BITS)}L)"
        for vote in votes
    )


def _tally_exprs(bit: int) -> dict[str, str]:
    """Return SQL for all tallies of a bit, by column name: one column per unrolled tally and an array for the rest."""
    starts = range(0, _COMPILED_VOTES, _TALLY_VOTES)
    unrolled = {
        f"tally{bit}_{start}": f"if(size(votes) > {start}, {_tally_expr(bit, start)}, 0L)"
        for start in starts
    }
    tail = f"transform(sequence({_COMPILED_VOTES}, size(votes) - 1, {_TALLY_VOTES}), at -> {_tally_expr(bit, 'at')})"
    return unrolled | {
        f"tallies{bit}": f"if(size(votes) > {_COMPILED_VOTES}, {tail}, NULL)"
    }


def _counters_expr(bit: int) -> str:
    """Return SQL that counts every ninth bit, starting at `bit`, over all votes by summing their tallies."""
    *unrolled, tail = _tally_exprs(bit % _TALLY_BITS)
    extract = f"(shiftright({{}}, {bit - bit % _TALLY_BITS}) & {_TALLY_VOTES * _counter_low_bit_mask(_COUNTER_BITS)}L)".format
    tail_sum = f"if({tail} IS NULL, 0L, aggregate({tail}, 0L, (sum, tally) -> sum + {extract('tally')}))"
    return " + ".join([*map(extract, unrolled), tail_sum])


def compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Replace `terms` with their `hashes`, the distinct hashes as `votes`, and the SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the votes. Votes are tallied seven at a time, and the
    tallies are summed in wider counters. Lines that would overflow a counter fall back to counting bit by bit.
    """
    majority = "2 * size(filter(votes, vote -> getbit(vote, bit) = 1Y)) > size(votes)"
    all_bits = f"sequence(0, {FINGERPRINT_BITS - 1})"
    fallback = f"aggregate({all_bits}, 0L, (bits, bit) -> bits | shiftleft(bigint({majority}), bit))"
    msb = _COUNTER_BITS - 1
    lsb_mask = _counter_low_bit_mask(_COUNTER_BITS)
    tallies = {
        name: tally
        for bit in range(_TALLY_BITS)
        for name, tally in _tally_exprs(bit).items()
    }
    # Bias each counter so that its most significant bit is set if and only if it counts a majority.
    bias = f"({2**msb - 1} - size(votes) div 2) * {lsb_mask}L"
    sums = [f"{bias} + {_counters_expr(bit)}" for bit in range(_COUNTER_BITS)]
    packed = " | ".join(
        f"shiftleft(shiftright({total}, {msb}) & {lsb_mask}L, {bit})"
        for bit, total in enumerate(sums)
    )
    hashed = lines.selectExpr(
        "*", "transform(terms, term -> xxhash64(term)) AS hashes"
    ).drop("terms")
    with_votes = hashed.selectExpr("*", "array_distinct(hashes) AS votes")
    with_tallies = with_votes.selectExpr(
        "*", *[f"{tally} AS {name}" for name, tally in tallies.items()]
    )
    fingerprint = (
        f"if(size(votes) < {2**_COUNTER_BITS}, {packed}, {fallback}) AS fingerprint"
    )
    return with_tallies.selectExpr("*", fingerprint).drop(*tallies)


def _frame_hashes_expr() -> str:
    """Return SQL for a line's frames: hashes of the prefix and suffix around each third of its terms.

    The thirds are also computed as if the line were one term shorter, so a line of two or more terms always shares a
    frame with a copy that has one term replaced or inserted. Missing frames default to the fingerprint.
    """
    frames = []
    for length, part in product(
        ("size(hashes)", "(size(hashes) - 1)"), range(_FRAME_PARTS)
    ):
        prefix_len = f"int({part} * {length} div {_FRAME_PARTS})"
        suffix_len = f"int({length} - {part + 1} * {length} div {_FRAME_PARTS})"
        args = f"slice(hashes, 1, {prefix_len}), {part}, slice(hashes, size(hashes) + 1 - {suffix_len}, {suffix_len})"
        frames.append(f"if({length} > 1, xxhash64({args}), fingerprint)")
    return f"array({', '.join(frames)})"


def _band_hashes_expr() -> str:
    """Return SQL for a line's bands: the smallest hashes of the sliding windows over the `ring` of its sorted votes.

    Each window is a random sample of terms, so lines with scattered edits are still likely to share a band.
    """
    # Inside a lambda, a slice would copy the whole ring for every window.
    window = ", ".join(f"get(ring, {{0}} + {offset})" for offset in range(_BAND_TERMS))
    hashes = _map_vote_positions(f"xxhash64({window})".format)
    return f"slice(sort_array({hashes}), 1, {_BANDS})"


def build_pigeonhole_masks(max_bits: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within Hamming distance `max_bits` match under at least one.

    Bits are assigned to blocks round-robin, and each mask omits `max_bits` blocks (Manku et al., "Detecting
    near-duplicates for web crawling", 2007). Larger inputs use more blocks, giving more masks that are more selective.
    """
    key_bits = log2(max(n_fingerprints, 1)) + _SPARE_KEY_BITS
    n_blocks = next(
        n
        for n in count(max_bits + 1)
        if FINGERPRINT_BITS * (n - max_bits) / n >= key_bits
    )
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, n_blocks - max_bits)]


def _get_first_occurrences(keyed_texts: DataFrame) -> DataFrame:
    """Return the hash (`node`) and first position (`place`) of each distinct normalised line that has terms.

    `signatures` holds the line's fingerprint, followed by its frames and bands.
    """
    lines = _explode_lines(keyed_texts).filter(F.col("line").rlike(TERM_PATTERN))
    lines = compute_fingerprints(
        lines.select(
            F.struct("document", "line_no").alias("place"),
            extract_terms("line").alias("terms"),
        )
    )
    lines = lines.selectExpr("*", "flatten(array_repeat(sort_array(votes), 2)) AS ring")
    signatures = f"array_distinct(concat(array(fingerprint), {_frame_hashes_expr()}, {_band_hashes_expr()})) AS signatures"
    with_signatures = lines.selectExpr("place", "xxhash64(hashes) AS node", signatures)
    return with_signatures.groupBy("node", "signatures").agg(
        F.min("place").alias("place")
    )


def _find_close_pairs(first_occurrences: DataFrame, max_bits: int) -> DataFrame:
    """Return the fingerprint pairs `p1 < p2` with a Hamming distance of at most `max_bits`."""
    fingerprints = materialize(
        first_occurrences.selectExpr("signatures[0] AS fingerprint").distinct()
    )
    masks = build_pigeonhole_masks(max_bits, fingerprints.count())
    join_keys = [
        f"xxhash64(fingerprint & {mask}L, {mask_index})"
        for mask_index, mask in enumerate(masks)
    ]
    pair_batches = []
    for start in range(0, len(join_keys), _MASKS_PER_BATCH):
        buckets = f"explode(array({', '.join(join_keys[start : start + _MASKS_PER_BATCH])})) AS bucket"
        pair_batches.append(
            materialize(
                find_hamming_pairs(
                    fingerprints.selectExpr("fingerprint", buckets), max_bits
                )
            )
        )
        clean_up_shuffle_files(first_occurrences)
    return (
        pair_batches[0]
        if len(pair_batches) == 1
        else materialize(reduce(DataFrame.union, pair_batches).distinct())
    )


def _get_signature_members(
    first_occurrences: DataFrame, close_pairs: DataFrame
) -> DataFrame:
    """Return each `signature` that is shared or in a close pair, with the `node` and `place` of each of its lines."""
    signatures = first_occurrences.selectExpr(
        "explode(signatures) AS signature", "node", "place"
    )
    shared = materialize(
        signatures.groupBy("signature").count().filter("count > 1").select("signature")
    )
    clean_up_shuffle_files(first_occurrences)
    return semi_join(
        signatures,
        shared.union(close_pairs.select("p1")).union(close_pairs.select("p2")),
    )


def _get_candidate_lines(keyed_texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `node`, `place`, normalised `text` and candidate `signatures` of each line in `members`."""
    candidates = members.groupBy("node", "place").agg(
        F.collect_list("signature").alias("signatures")
    )
    candidates = materialize(candidates.select("*", "place.*"))
    lines = _explode_lines(
        BlockedBloomFilter.of(candidates, "document").possible_hits(keyed_texts)
    )
    lines = lines.select(F.struct("document", "line_no").alias("place"), "line")
    lines = BlockedBloomFilter.of(candidates, "place").possible_hits(lines)
    matched = lines.dropDuplicates(["place"]).join(
        candidates.hint("shuffle_hash"), "place"
    )
    return matched.select(
        "node",
        "place",
        F.array_join(extract_terms("line"), " ").alias("text"),
        "signatures",
    )


def _max_edit_distance(max_len: Column, min_similarity: float) -> Column:
    return ((1 - min_similarity) * max_len + 1e-9).cast("int")


def _pair_struct(one: Column, other: Column) -> Column:
    return F.struct(one.alias("one"), other.alias("other"))


def _join_terms(line_terms: Column) -> Column:
    return F.array_join(F.array_append(line_terms, ""), " ")


def _reversed_suffixes(pair: Column) -> Column:
    """Strip the common prefix from both term arrays and reverse what remains."""
    one, other = pair["one"], pair["other"]
    first_diff = F.array_position(
        F.array_append(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False),
        False,
    )
    return bind_once(
        first_diff.cast("int"),
        lambda pos: _pair_struct(
            *[F.reverse(F.slice(x, pos, F.size(x))) for x in (one, other)]
        ),
    )


def _terms_within_edit_limit(one: Column, other: Column, allowed: Column) -> Column:
    """Return true if a greedy term-by-term alignment takes at most `allowed` edits. False is inconclusive.

    On a mismatch, a one-term lookahead detects an insertion or deletion. Anything else is treated as a substitution.
    """

    def make_state(shift: Column, cost: Column) -> Column:
        return F.struct(shift.alias("shift"), cost.alias("cost"))

    def advance(acc: Column, index: Column) -> Column:
        shift, cost = acc["shift"], acc["cost"]
        a = F.get(one, index)
        next_a = F.get(one, index + 1)
        b = F.get(other, index + shift)
        next_b = F.get(other, index + shift + 1)
        misaligned = ~next_a.eqNullSafe(next_b)
        max_len = F.greatest(F.length(a), F.length(b))
        return (
            F.when((cost > allowed) | (a == b), acc)
            .when(
                b.isNull() | (misaligned & (next_a == b)),
                make_state(shift - 1, cost + F.length(a) + 1),
            )
            .when(
                misaligned & (a == next_b),
                make_state(shift + 1, cost + F.length(b) + 1),
            )
            .otherwise(
                make_state(
                    shift,
                    cost
                    + F.when(max_len > _PIECE_CHARS, max_len).otherwise(
                        F.levenshtein(a, b)
                    ),
                )
            )
        )

    def finish(acc: Column) -> Column:
        trailing_terms = F.slice(other, F.size(one) + acc["shift"] + 1, F.size(other))
        return acc["cost"] + F.length(_join_terms(trailing_terms)) <= allowed

    return F.aggregate(
        F.transform(one, lambda _, index: index),
        make_state(F.lit(0), F.lit(0)),
        advance,
        finish,
    )


def _ends_within_edit_limit(one: Column, other: Column, allowed: Column) -> Column:
    """Return false if the texts' prefixes or suffixes alone need more than `allowed` edits. True is inconclusive.

    Trimming the same number of characters from the same end of both never increases their distance, so any such trim
    gives a lower bound.
    """
    length_diff = F.abs(F.length(one) - F.length(other))
    # Roughly how much of the shorter text it takes to reach the edit limit if the two texts are unrelated.
    width = (1.6 * allowed - 1.2 * length_diff).cast("int") + _END_MARGIN_CHARS
    trim_len = F.least(F.length(one), F.length(other)) - width

    def is_within_limit(slice_fn: Callable[[Column, Column], Column]) -> Column:
        return (
            F.levenshtein(
                *[slice_fn(text, F.length(text) - trim_len) for text in (one, other)]
            )
            <= allowed
        )

    return (trim_len <= width) | (is_within_limit(F.left) & is_within_limit(F.right))


def _distance_fits(one: Column, other: Column, allowed: Column) -> Column:
    return F.call_function("levenshtein", one, other, allowed) >= 0


def _nearest_offset(anchor: Column, text: Column, expected: Column) -> Column:
    """Return the offset of the occurrence of `anchor` in `text` nearest to `expected`; negative if there is none."""

    def find_last_offset(prefix: Column) -> Column:
        return (
            F.length(prefix)
            - F.length(F.call_function("substring_index", prefix, anchor, F.lit(-1)))
            - _ANCHOR_CHARS
        )

    def pick_nearest(after: Column, before: Column) -> Column:
        return F.when(
            (after >= 0) & ((before < 0) | (before + after < 2 * expected)), after
        ).otherwise(before)

    def search_backward(after: Column) -> Column:
        before = bind_once(
            text.substr(F.lit(1), expected + _ANCHOR_CHARS), find_last_offset
        )
        return F.when(after == expected, after).otherwise(
            bind_once(before, lambda offset: pick_nearest(after, offset))
        )

    return bind_once(F.position(anchor, text, expected + 1) - 1, search_backward)


def _piecewise_distance(one: Column, other: Column, allowed: Column) -> Column:
    """Return an upper bound on the edit distance by summing it over pieces that start with a shared anchor.

    Any split points give a bound. It is tight when they align, so each anchor is searched for near the offset that
    makes both pieces the same length. The search for split points stops once the bound exceeds `allowed`.
    """

    def make_state(pos1: Column, pos2: Column, cost: Column) -> Column:
        return F.struct(pos1.alias("at1"), pos2.alias("at2"), cost.alias("cost"))

    def piece_distance(pieces: Column) -> Column:
        a, b = pieces["one"], pieces["other"]
        max_len = F.greatest(F.length(a), F.length(b))
        return (
            F.when(a == b, 0)
            .when(max_len > piece_limit, max_len)
            .otherwise(F.levenshtein(a, b))
        )

    def cumulative_cost(acc: Column, pos1: Column, pos2: Column) -> Column:
        pieces = _pair_struct(
            one.substr(acc["at1"], pos1 - acc["at1"]),
            other.substr(acc["at2"], pos2 - acc["at2"]),
        )
        return acc["cost"] + bind_once(pieces, piece_distance)

    def advance(acc: Column, pos1: Column) -> Column:
        def split_at(offset: Column) -> Column:
            pos2 = acc["at2"] + offset
            return F.when(offset < 0, acc).otherwise(
                make_state(pos1, pos2, cumulative_cost(acc, pos1, pos2))
            )

        width = pos1 - acc["at1"]
        window = other.substr(acc["at2"], 2 * width + _PIECE_CHARS + _ANCHOR_CHARS)
        search_args = _pair_struct(one.substr(pos1, F.lit(_ANCHOR_CHARS)), window)
        anchor_offset = bind_once(
            search_args,
            lambda texts: _nearest_offset(texts["one"], texts["other"], width),
        )
        exceeds_limit = (
            acc["cost"] + F.when(width > piece_limit, width).otherwise(0) > allowed
        )
        return F.when(exceeds_limit, acc).otherwise(bind_once(anchor_offset, split_at))

    def finish(acc: Column) -> Column:
        return cumulative_cost(acc, F.length(one) + 1, F.length(other) + 1)

    step = F.greatest(F.lit(_PIECE_CHARS), (F.length(one) / _MAX_PIECES).cast("int"))
    piece_limit = _MAX_MISSED_ANCHORS * step
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.length(one) - _ANCHOR_CHARS), step
    )
    return F.aggregate(
        starts, make_state(F.lit(1), F.lit(1), F.lit(0)), advance, finish
    )


def are_similar(
    text1: Column, text2: Column, min_similarity: float, plainly: bool | Column = False
) -> Column:
    """Check whether two normalised lines meet `min_similarity`. With `plainly`, only fast-path matches count.

    Edit distance takes quadratic time, so cheaper checks run first. A pair is rejected if its lengths differ too much.
    Common leading and trailing terms are then stripped, and the pair is accepted if the term-by-term or piecewise
    upper bound is within the edit limit. Most other pairs are rejected on their prefixes or suffixes alone. These
    optimisations do not change the result.
    """

    def is_within_limit(allowed: Column, trimmed: Column) -> Column:
        def compare_chars(texts: Column) -> Column:
            one, other = texts["one"], texts["other"]
            exact_check = (
                ~F.lit(plainly)
                & _ends_within_edit_limit(one, other, allowed)
                & _distance_fits(one, other, allowed)
            )
            return (_piecewise_distance(one, other, allowed) <= allowed) | exact_check

        sides = trimmed["one"], trimmed["other"]
        return _terms_within_edit_limit(*sides, allowed) | bind_once(
            _pair_struct(*map(_join_terms, sides)), compare_chars
        )

    def compare(allowed: Column) -> Column:
        trimmed = bind_once(
            bind_once(
                _pair_struct(F.split(text1, " "), F.split(text2, " ")),
                _reversed_suffixes,
            ),
            _reversed_suffixes,
        )
        return (F.abs(F.length(text1) - F.length(text2)) <= allowed) & bind_once(
            trimmed, lambda pair: is_within_limit(allowed, pair)
        )

    return bind_once(
        _max_edit_distance(
            F.greatest(F.length(text1), F.length(text2)), min_similarity
        ),
        compare,
    )


def _filter_similar_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float, plainly: bool | Column
) -> DataFrame:
    """Keep the node pairs whose lines pass `are_similar`."""
    is_similar = are_similar(F.col("text1"), F.col("text2"), min_similarity, plainly)
    return join_node_values(pairs, lines, "text").filter(is_similar)


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each line with the leader (smallest node) of its most frequent signature, excluding those it leads."""
    leaders = materialize(
        members.groupBy("signature").agg(
            F.expr("(count(*) AS n, min(node) AS leader) AS head")
        )
    )
    # The signature with the most lines is likely to be central to its cluster.
    with_leaders = lookup_join(members, leaders, ["signature"]).filter(
        "head.leader != node"
    )
    return with_leaders.groupBy("node").agg(F.max("head")["leader"]).toDF("p1", "p2")


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the component pairs in `links` and return each line's `node`, `place` and updated `component`."""
    links = materialize(links.toDF("p1", "p2").distinct())
    if links.isEmpty():
        return placed
    component_map = connected_components(links, among_neighbours).selectExpr(
        "node AS component", "component AS merged"
    )
    placed = lookup_join(placed, component_map, ["component"], "left")
    return materialize(
        placed.selectExpr("node", "place", "coalesce(merged, component) AS component")
    )


def _ranked(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Return each member's `signature` and `node`, with a `rank` that orders components by size."""
    ranks = lookup_join(placed, placed.groupBy("component").count(), ["component"])
    ranks = ranks.selectExpr("node", "(count, component) AS rank")
    return materialize(
        lookup_join(members.select("signature", "node"), ranks, ["node"])
    )


def _signature_routes(close_pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return routes from a line's `own` signature to each equal or close `signature` that has a higher-ranked line.

    `n_hosts` is the number of lines with the target signature, and `head` is the highest-ranked of them.
    """
    summary = F.expr(
        "(min(rank) AS low, max((rank, node)) AS head, count(*) AS n_hosts) AS summary"
    )
    summaries = materialize(
        ranked.groupBy("signature").agg(summary).toDF("node", "summary")
    )
    self_routes = summaries.selectExpr(
        "node AS own", "node AS signature", "summary.low", "summary AS host"
    )
    edges = [
        f"(p{a} AS own, p{b} AS signature, summary{a}.low AS low, summary{b} AS host)"
        for a, b in ("12", "21")
    ]
    close_routes = join_node_values(close_pairs, summaries, "summary").selectExpr(
        f"inline(array({', '.join(edges)}))"
    )
    routes = self_routes.union(close_routes).filter("low < host.head.rank")
    return materialize(routes.select("own", "signature", "host.head", "host.n_hosts"))


def _join_lines_to_routes(routes: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each line to its routes with a higher-ranked head, which avoids comparing a large component with itself."""
    routed_lines = (
        ranked.withColumnRenamed("signature", "own")
        .join(routes, "own")
        .filter("rank < head.rank")
    )
    return materialize(routed_lines.drop("own"))


def _active_members(routes: DataFrame, ranked: DataFrame) -> DataFrame:
    """Keep the members at either end of a route. Components only grow, so no other signature can ever merge two."""
    return materialize(
        semi_join(ranked, routes.select("signature").union(routes.select("own")))
    )


def _pairs_with_heads(visits: DataFrame) -> DataFrame:
    """Pair each signature's head with one line from every component routed to that signature.

    A pair is `crowded` if any signature that produced it has more than `_FEW_LINES` lines.
    """
    pairs = visits.groupBy("signature", "rank", "head", "n_hosts").agg(
        F.max("node").alias("p1")
    )
    pairs = pairs.selectExpr(
        "p1",
        "head.node AS p2",
        "rank.component AS a",
        "head.rank.component AS b",
        "n_hosts",
    )
    return pairs.groupBy("p1", "p2", "a", "b").agg(
        (F.max("n_hosts") > _FEW_LINES).alias("crowded")
    )


def _remaining_links(
    visits: DataFrame, ranked: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the component pairs of all similar candidates that are still in different components.

    Each text is shuffled once per signature and tile rather than once per pair. Lines that share several signatures
    are compared under the smallest. Only links are output, but every pair needs a comparison, so the cost is quadratic
    in the number of dissimilar lines that share a long passage. Tiling spreads this skew across tasks.
    """
    tiles = [
        F.ceil(n / _TILE_LINES).alias(f"tiles{side}")
        for side, n in ((1, F.count("*")), (2, F.max("n_hosts")))
    ]
    tile_counts = materialize(visits.groupBy("signature").agg(*tiles))

    def assign_tiles(df: DataFrame, side: int, other: int) -> DataFrame:
        df = lookup_join(
            df.select("signature", "node", "rank"), tile_counts, ["signature"]
        )
        return df.join(lines, "node").selectExpr(
            "signature",
            *[f"{name} AS {name}{side}" for name in ("rank", "signatures", "text")],
            f"length(text) AS length{side}",
            f"pmod(node, tiles{side}) AS tile{side}",
            f"explode(sequence(0L, tiles{other} - 1)) AS tile{other}",
        )

    texts = (F.col("text1"), F.col("text2"))
    max_len = F.greatest("length1", "length2")
    max_edits = _max_edit_distance(max_len, min_similarity)
    should_compare = (
        (F.abs(F.col("length1") - F.col("length2")) <= max_edits)
        & F.expr("rank1 < rank2")
        & F.expr(
            "a.signature = coalesce(array_min(array_intersect(signatures1, signatures2)), a.signature)"
        )
    )
    # Most remaining pairs are dissimilar, and the fast-path checks can only confirm a match.
    exact_check = _ends_within_edit_limit(*texts, max_edits) & _distance_fits(
        *texts, max_edits
    )
    is_link = F.when(
        should_compare,
        F.when(max_len <= _SHORT_CHARS, exact_check).otherwise(
            are_similar(*texts, min_similarity)
        ),
    )
    same_tile = F.expr(
        "a.signature = b.signature AND a.tile1 = b.tile1 AND a.tile2 = b.tile2"
    )
    # Spark would not push this predicate from a filter down into the join, and would copy both texts for every pair.
    links = (
        assign_tiles(visits, 1, 2)
        .alias("a")
        .join(assign_tiles(ranked, 2, 1).alias("b").hint("merge"), same_tile & is_link)
    )
    return links.select("rank1.component", "rank2.component")


def _find_near_duplicate_lines(
    close_pairs: DataFrame, members: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the `place` of every distinct line that shares a connected component with an earlier line.

    Lines are first compared with leaders, and each resulting component with its largest neighbour. This resolves a
    large cluster of variants in a few comparisons per line. Every candidate pair that could still merge two components
    is then verified, so the components are the same as if all links had been computed.
    """
    links = _filter_similar_pairs(
        materialize(_pairs_with_leaders(members)), lines, min_similarity, plainly=True
    )
    components = _merged(
        lines.selectExpr("node", "place", "node AS component"), links.select("p1", "p2")
    )
    ranked = _ranked(members, components)
    routes = _signature_routes(close_pairs, ranked)
    ranked = _active_members(routes, ranked)
    routed_lines = _join_lines_to_routes(routes, ranked)
    head_pairs = materialize(_pairs_with_heads(routed_lines))
    if not head_pairs.isEmpty():
        clean_up_shuffle_files(lines)
        links = _filter_similar_pairs(
            head_pairs, lines, min_similarity, plainly=~F.col("crowded")
        )
        components = _merged(components, links.select("a", "b"))
        ranked = _ranked(ranked, components)
        routed_lines = _join_lines_to_routes(
            _signature_routes(close_pairs, ranked), ranked
        )
    if not routed_lines.isEmpty():
        clean_up_shuffle_files(lines)
        components = _merged(
            components, _remaining_links(routed_lines, ranked, lines, min_similarity)
        )
    earliest = components.groupBy("component").agg(F.min("place").alias("earliest"))
    return (
        lookup_join(components, earliest, ["component"])
        .filter("place != earliest")
        .select("place")
    )


def _kept_lines(
    keyed_texts: DataFrame, max_bits: int, min_similarity: float
) -> DataFrame:
    """Return the `kept` line numbers of each `document` with a first occurrence, ignoring lines without terms."""
    first_occurrences = materialize(_get_first_occurrences(keyed_texts))
    clean_up_shuffle_files(first_occurrences)
    close_pairs = _find_close_pairs(first_occurrences, max_bits)
    members = materialize(_get_signature_members(first_occurrences, close_pairs))
    lines = materialize(_get_candidate_lines(keyed_texts, members))
    clean_up_shuffle_files(first_occurrences)
    duplicates = _find_near_duplicate_lines(close_pairs, members, lines, min_similarity)
    flagged = first_occurrences.selectExpr("place.*", "true AS stays").union(
        duplicates.selectExpr("place.*", "false")
    )
    kept_expr = "array_except(collect_list(if(stays, line_no, NULL)), collect_list(if(stays, NULL, line_no)))"
    return flagged.groupBy("document").agg(F.expr(f"{kept_expr} AS kept"))


def dedup_lines(
    docs: DataFrame, max_bits: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return each original `row` of docs with its line-deduplicated `text`, `n_lines` and `n_removed`.

    Lines are split on line feeds. Occurrences are ordered by `doc_id` (nulls first), then by text hash, then by
    position. Lines that differ only in case, punctuation or whitespace are always detected, as are similar lines of
    two or more terms that differ by one replaced, inserted or deleted term. With more edits, detection is
    probabilistic: nearly certain if a tenth of the terms differ, but unlikely if most do, e.g. a typo in every word.

    Lines without a letter or digit are always kept, and long lines are compared in full. A null text stays null and
    has no lines; a document with every line removed is kept with an empty text. Duplicate rows count as one document
    and all get the same result. Other columns pass through inside `row`, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "kept")
    with scratch_scope(spark):
        _kept_lines(
            docs.select(document_key(), "text"), max_bits, min_similarity
        ).write.parquet(path)
    clean_up_shuffle_files(docs)
    rows = docs.select(document_key(), row_struct()).join(
        spark.read.parquet(path), "document", "left"
    )
    rows = rows.select("row", "kept", F.split("row.text", "\n").alias("lines"))
    no_term_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(TERM_PATTERN), i))
    )
    rows = rows.withColumn(
        "kept", F.sort_array(F.concat(F.coalesce("kept", F.array()), no_term_indices))
    )
    return rows.selectExpr(
        "row",
        "array_join(transform(kept, at -> lines[at]), '\n') AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
    )


def drop_repeated_lines(
    docs: DataFrame, max_bits: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return docs with their original columns, taking `text` from `dedup_lines` and updating `n_chars` if present.

    A document is dropped if it had lines with terms and all of them were removed.
    """
    deduped = dedup_lines(docs, max_bits, min_similarity)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(TERM_PATTERN)
    # A filter would be pushed down below the projection that rebuilds the text, which would then be evaluated twice.
    return deduped.select(
        F.explode(F.array_repeat(row, should_keep.cast("int"))).alias("row")
    ).select("row.*")
