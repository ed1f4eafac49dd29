"""Tokenize whole documents, sharded by `doc_id` range. Used by both sequence packing and the record writer."""

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import groupby
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from pitchside.files import materialize
from pitchside.llm.batches import slice_text_batches
from pitchside.llm.storage import open_file, share
from pitchside.operators.scan import OrderedGroups, RunningSum

# Caps the list of shard boundaries sent to every task. Shards grow past their target size to stay within this limit.
MAX_SHARDS = 2**18

# Together these limit an encoder's memory usage to about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

_PUNCTUATION = ".,;:!?"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _splits_at_word_ends(config: dict) -> bool:
    """Check whether a text can be split at `_word_ends` and encoded in parts without changing its token ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or token["content"].isalpha() for token in added_tokens
        )
        and not any(
            set(token["content"]) & {" ", *_PUNCTUATION} for token in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where a space follows non-whitespace, or punctuation follows a-z."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    prev1 = data[spaces - 1]
    prev2 = data[spaces - 2]
    prev3 = data[spaces - 3]
    spaces = spaces[
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    punct = (
        np.concatenate([np.flatnonzero(data[1:] == ord(char)) for char in _PUNCTUATION])
        + 1
    )
    return np.concatenate(
        [spaces, punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]]
    )


class _WordIdCache(dict):
    """Cache mapping a word's UTF-8 bytes to its token ids (little-endian uint32). Encodes the word on a cache miss."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._by_word = by_word
        # A byte-level vocabulary maps bytes that are not printable in Latin-1 to code points starting at U+0100.
        unprintable = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        self._spelling = [
            256 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        # The pre-tokenizer never splits a run of Latin, Greek or Cyrillic letters, so pass it directly to the model.
        if (
            self._by_word
            and text.removeprefix(" ").isalpha()
            and (text.isascii() or max(text) < "\u0500")
        ):
            ids = [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(self._spelling)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = packed
        return packed

    def trim(self) -> None:
        """Evict the newest half of the cache if it is over capacity. Frequent words tend to be cached first."""
        for _ in range(len(self) // 2 if len(self) > _MAX_CACHED_WORDS else 0):
            self.popitem()


class Encoder:
    """Encodes texts using a Hugging Face `tokenizers` file, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once and then served
    from a bounded cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_file: str | None = None):
        with open_file(tokenizer_file or default_tokenizer_file()) as file:
            self._definition = file.read().decode()
        self._by_word = _splits_at_word_ends(json.loads(self._definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying `Tokenizer`, built lazily in the process that first uses it."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> _WordIdCache:
        return _WordIdCache(self.tokenizer, self._by_word)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Null texts produce empty arrays."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        text_offsets, data = _offsets_and_data(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._by_word:
            is_split[_word_ends(np.frombuffer(data, np.uint8))] = True
        splits = np.flatnonzero(is_split)
        words = pa.Array.from_buffers(
            texts.type, len(splits) - 1, [None, pa.py_buffer(splits), data]
        ).dictionary_encode()

        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        id_offsets, ids = _offsets_and_data(
            pa.array(map(self._word_ids.__getitem__, distinct), texts.type).take(
                words.indices
            )
        )
        self._word_ids.trim()
        return np.split(
            np.frombuffer(ids, "<u4"),
            id_offsets[np.searchsorted(splits, text_offsets[1:-1])] // 4,
        )


def _offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return the array's value offsets, rebased to zero, and the matching slice of its data buffer."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


class EncodedDocument(NamedTuple):
    """A tokenized document. The last id is the end-of-document token."""

    shard: int
    doc_id: int | None
    ids: np.ndarray


def _shard_starts(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the starting `doc_id` of each shard after the first. Using exact sizes keeps them deterministic."""
    size = F.expr("sum(1 + coalesce(octet_length(text), 0)) AS bytes")
    sizes = materialize(texts.where("doc_id IS NOT NULL").groupBy("doc_id").agg(size))
    shard_bytes = max(
        shard_bytes, ceil((sizes.agg(F.sum("bytes")).first()[0] or 0) / MAX_SHARDS)
    )
    running_totals = (
        OrderedGroups.whole(sizes, ["doc_id"])
        .scan(before=RunningSum("bytes", inclusive=False))
        .rows()
    )
    boundaries = running_totals.groupBy(F.expr(f"before div {shard_bytes}")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return np.sort(boundaries.select("doc_id").toArrow()["doc_id"].to_numpy())[1:]


def map_encoded_shards(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    shard_bytes: int,
    process_shard: Callable[[int, Iterator[EncodedDocument]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Call `process_shard` with each shard's number and tokenized documents, and return its batches as a DataFrame.

    Shards are numbered in `doc_id` order and hold about `shard_bytes` of text. Documents are streamed in the same
    order, with nulls first and ties broken by text; rows with the same id go to the same shard. Texts are shuffled
    once and tokenized after the shuffle.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    boundaries = _shard_starts(texts, shard_bytes)
    broadcast_encoder = share(docs.sparkSession, encoder)

    @F.arrow_udf("bigint")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries,
                doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(),
                side="right",
            )
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedDocument]:
        end_token = np.array([end_id], np.uint32)
        for batch in slice_text_batches(batches):
            batch_token_ids = broadcast_encoder.value.encode(batch["text"])
            for shard, doc_id, token_ids in zip(
                batch["shard"].tolist(), batch["doc_id"].tolist(), batch_token_ids
            ):
                yield EncodedDocument(
                    shard, doc_id, np.concatenate((token_ids, end_token))
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, documents in groupby(encode_batches(batches), attrgetter("shard")):
            yield from process_shard(shard, documents)

    sharded = texts.withColumn("shard", assign_shard("doc_id")).repartitionById(
        len(boundaries) + 1, F.col("shard").cast("int")
    )
    return sharded.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        process_partition, from_arrow_schema(schema)
    )
