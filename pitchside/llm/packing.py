"""Pack documents, in order, into training sequences that end on document or sentence boundaries.

Cutting the token stream every 2,048 tokens needs no padding but splits sentences, while never cutting a document needs
a lot of padding. This module uses dynamic programming to choose cuts that minimise padding plus truncation penalties.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pitchside.llm.batches import batch_rows
from pitchside.llm.tokens import EncodedDocument, Encoder, map_encoded_shards

# sequence_id = shard index * SEQUENCE_IDS_PER_SHARD + index of the sequence within its shard.
SEQUENCE_IDS_PER_SHARD = 2**32

_PIECE = pa.struct(
    {
        name: pa.int64()
        for name in ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
    }
)
_SEQUENCE = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE),
    }
)
_SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]]*\Z""")
_CERTAIN_END = re.compile(r"[\n。！？]\Z")


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and the penalties for cutting within a document, measured in padding tokens.

    `horizon` bounds memory use per task: cuts are planned for about that many tokens at a time. The last sequence of
    each plan is not emitted, but carried over and replanned with the documents that follow.
    """

    window: int = 2048
    between_sentences: int = 16
    within_sentence: int = 128
    end_id: int = 1
    pad_id: int = 0
    pad_powers_of_two: bool = False
    horizon: int = 2**21

    def __post_init__(self):
        if self.window < 1 or not 0 <= self.between_sentences <= self.within_sentence:
            raise ValueError(
                "The window is positive, and a cut within a sentence costs at least one between two."
            )

    def padded_length(self, n_tokens: int) -> int:
        """Return `window`, or `n_tokens` if it is a power of two and `pad_powers_of_two` is off (the default)."""
        return (
            n_tokens
            if n_tokens.bit_count() == 1 and not self.pad_powers_of_two
            else self.window
        )


class SentenceBoundaryFlags(NamedTuple):
    """Flags indexed by token id: definitely ends a sentence, may end a sentence, and starts with whitespace."""

    certain_end: np.ndarray
    possible_end: np.ndarray
    spaced: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self:
        """Build the flags from a tokenizer's vocabulary. An extra all-false entry covers out-of-vocabulary ids."""
        texts = [
            *tokenizer.decode_batch(
                [[token] for token in range(tokenizer.get_vocab_size())]
            ),
            "",
        ]
        flags = [
            (_CERTAIN_END.search(text), _SENTENCE_END.search(text), text[:1].isspace())
            for text in texts
        ]
        return cls(*np.array(flags, bool).T.copy())

    def boundaries(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions in `ids` where a new sentence or line starts."""
        certain_end, possible_end, leading_space = [
            flags.take(ids, mode="clip") for flags in self
        ]
        return (
            np.flatnonzero(certain_end[:-1] | (possible_end[:-1] & leading_space[1:]))
            + 1
        )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cuts that minimise padding plus penalties, from the first to the last of the ascending `positions`.

    Going from cut i to cut j costs window - (position j - position i) + penalty j. For any j, the best i within the
    window is therefore the one that minimises cost + position. A monotonic queue keeps that minimum at its head.
    """
    predecessors = [0]
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        best_score, _, previous = queue[0]
        predecessors.append(previous)
        best_score += window + penalties[index]
        while queue[-1][0] >= best_score:
            queue.pop()
        queue.append((best_score, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _candidate_cuts(
    document_bounds: np.ndarray, sentence_starts: np.ndarray, rules: PackingRules
) -> tuple[list, list]:
    """Return candidate cut positions and their penalties.

    Mid-sentence cuts are included for sentences so long that keeping them whole may cost more than splitting them.
    """
    boundaries = np.union1d(document_bounds, sentence_starts)
    stride = max(1, min(rules.window, rules.within_sentence) // 8)
    long_sentences = np.flatnonzero(
        np.diff(boundaries) > min(rules.window, rules.within_sentence)
    )
    mid_sentence_cuts = [
        np.arange(boundaries[i] + stride, boundaries[i + 1], stride)
        for i in long_sentences
    ]
    positions = np.sort(np.concatenate([boundaries, *mid_sentence_cuts]))
    penalties = np.full(len(positions), rules.within_sentence)
    penalties[np.searchsorted(positions, sentence_starts)] = rules.between_sentences
    penalties[np.searchsorted(positions, document_bounds)] = 0
    return positions.tolist(), penalties.tolist()


class _PendingDocument(NamedTuple):
    """A document whose tokens from `start` onwards have not been packed yet."""

    document: EncodedDocument
    copy: int
    start: int


def _plan_sequences(
    pending: list[_PendingDocument], flags: SentenceBoundaryFlags, rules: PackingRules
) -> Iterator[tuple[np.ndarray, list]]:
    """Split the pending tokens into sequences and yield the token ids and pieces of each.

    A piece is a (pending document, length) pair, with the document's `start` set to the start of the piece.
    """
    parts = [item.document.ids[item.start :] for item in pending]
    ids = np.concatenate(parts)
    bounds = np.cumsum([0, *map(len, parts)])
    cuts = find_optimal_cuts(
        *_candidate_cuts(bounds, flags.boundaries(ids), rules), rules.window
    )
    bounds, doc_index = bounds.tolist(), 0
    for begin, end in pairwise(cuts):
        pieces, position = [], begin
        while position < end:
            item, stop = pending[doc_index], min(end, bounds[doc_index + 1])
            pieces.append(
                (
                    item._replace(start=item.start + position - bounds[doc_index]),
                    stop - position,
                )
            )
            position = stop
            doc_index = doc_index + (stop == bounds[doc_index + 1])
        yield ids[begin:end], pieces


def _generate_sequences(
    documents: Iterator[EncodedDocument],
    flags: SentenceBoundaryFlags,
    rules: PackingRules,
) -> Iterator[tuple[np.ndarray, list]]:
    pending, n_pending_tokens = [], 0
    for _, copies in groupby(documents, attrgetter("doc_id")):
        for copy_index, document in enumerate(copies):
            pending.append(_PendingDocument(document, copy_index, 0))
            n_pending_tokens += len(document.ids)
            if n_pending_tokens >= rules.horizon:
                *completed, (ids, pieces) = _plan_sequences(pending, flags, rules)
                yield from completed
                pending = [item for item, _ in pieces]
                n_pending_tokens = len(ids)
    yield from _plan_sequences(pending, flags, rules)


def _as_row(
    sequence_id: int, ids: np.ndarray, pieces: list, rules: PackingRules
) -> dict:
    padded = np.full(rules.padded_length(len(ids)), rules.pad_id, "<u4")
    padded[: len(ids)] = ids
    piece_records, offset = [], 0
    for (document, copy_index, start), length in pieces:
        piece_records.append(
            (document.doc_id, copy_index, start, length, len(document.ids), offset)
        )
        offset += length
    return {
        "sequence_id": sequence_id,
        "n_tokens": len(ids),
        "token_ids": padded.tobytes(),
        "pieces": piece_records,
    }


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    rules: PackingRules = PackingRules(),
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Encode docs (`doc_id`, `text`) and pack them, in `doc_id` order, into one row per sequence.

    Each row has `sequence_id`, `token_ids` (little-endian uint32, padded to `padded_length`), the unpadded length
    `n_tokens`, and its `pieces`. Sequence ids increase in document order but are not consecutive. Shards are packed in
    parallel, at the cost of one short sequence each, and the same input gives the same sequences on any cluster.

    A null or empty text is encoded as just the end id, and a long text spans multiple sequences. Rows with a null id
    come first. Every row is packed: rows with the same id are ordered by text and distinguished by the `copy` field of
    their pieces. Ties between equal-cost cuts go to the later cut. Other columns are ignored, and empty input gives no
    sequences.
    """
    flags = SentenceBoundaryFlags.of(Encoder(tokenizer_file).tokenizer)

    def pack_shard(
        shard: int, documents: Iterator[EncodedDocument]
    ) -> Iterator[pa.RecordBatch]:
        indexed = enumerate(
            _generate_sequences(documents, flags, rules), shard * SEQUENCE_IDS_PER_SHARD
        )
        return batch_rows(
            (_as_row(seq_id, *sequence, rules) for seq_id, sequence in indexed),
            _SEQUENCE,
            "token_ids",
        )

    return map_encoded_shards(
        docs, Encoder(tokenizer_file), rules.end_id, shard_bytes, pack_shard, _SEQUENCE
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: a contiguous span of one document within one sequence.

    Each row has the document's `doc_id`, `copy` and `doc_tokens`, the span's `start` and `length` in the document, its
    `sequence_id` and `offset` in the sequence, and its own `token_ids`.
    """
    ids_expr = "substring(token_ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> (piece, {ids_expr} AS token_ids)))",
    )
    return pieces.select("piece.*", "sequence_id", "token_ids")
