"""Tests for token record round trips, the documented binary layout and corruption detection."""

import os
import random
import struct

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from pitchside.llm.framing import CorruptRecordError, RecordFramer
from pitchside.llm.records import read_records, write_records
from pitchside.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    unpack_token_ids,
    to_sorted_tuples,
    encode_with_library_tokenizer,
    generate_text,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

_ROWS = [
    *[(7 * i - 100, generate_text(i, 20 + 5 * i)) for i in range(40)],
    *enumerate(EDGE_CASE_TEXTS, 2**62),
    *[
        (5000, "repeated"),
        (5000, "repeated"),
        (5000, "another"),
        (None, "no id"),
        (-(2**63), generate_text(0, 30_000)),
    ],
]


def _compute_bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def _compute_masked_crc32c(data: bytes) -> bytes:
    crc = _compute_bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_reference_across_lengths():
    framer = RecordFramer()
    data = random.Random(0).randbytes(5000)
    assert framer.crc32c(b"123456789") == 0xE3069283
    for length in [*range(10), *range(2044, 2054), 4096, 5000]:
        assert framer.crc32c(data[:length]) == _compute_bitwise_crc32c(data[:length])


def test_unframe_detects_bit_flips_and_truncation():
    framer = RecordFramer()
    record = framer.frame(b"payload")
    assert framer.unframe(record) == b"payload"
    bit_flipped_records = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    for corrupt_record in bit_flipped_records + [
        record[:length] for length in range(len(record))
    ]:
        with pytest.raises(CorruptRecordError):
            framer.unframe(corrupt_record)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_library_tokenizer(name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    fragments = [
        *" " * 8,
        *"abяß×1.,!'\xad\n\t\xa0\x85\u2003\u3000\u1680é日😀\x1f",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoder = Encoder(tokenizer_path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    for start, stop in [(0, 2), (0, 1000), (900, len(texts))]:
        assert [
            token_ids.tolist()
            for token_ids in encoder.encode(pa.array(texts)[start:stop])
        ] == expected[start:stop]


def test_documents_round_trip_in_doc_id_order(strained_spark, new_folder):
    output_dir = str(new_folder() / "with space")
    write_records(
        add_conflicting_columns(make_documents(strained_spark, _ROWS)),
        output_dir,
        shard_bytes=4000,
    )
    records = (
        read_records(strained_spark, output_dir).orderBy("shard", "record_no").collect()
    )
    assert len({record.shard for record in records}) > 5
    start = 0
    for record, (doc_id, text) in zip(records, to_sorted_tuples(_ROWS), strict=True):
        assert (record.doc_id, record.start, unpack_token_ids(record.token_ids)) == (
            doc_id,
            start,
            [*encode_with_library_tokenizer(text), 0],
        )
        start += len(record.token_ids) // 4

    shuffled, same_seed_records, other_seed_records = [
        read_records(strained_spark, output_dir, seed).collect() for seed in (1, 1, 2)
    ]
    assert shuffled == same_seed_records and records != shuffled != other_seed_records
    assert sorted(shuffled, key=lambda record: record.start) == records


def test_output_files_are_independent_of_input_partitioning(spark, new_folder):
    def write_and_read_files(num_partitions: int) -> dict:
        output_dir = new_folder()
        write_records(
            make_documents(spark, _ROWS).repartition(num_partitions),
            output_dir.as_uri(),
            shard_bytes=9000,
        )
        return {
            path.name: path.read_bytes()
            for path in output_dir.iterdir()
            if path.is_file()
        }

    assert write_and_read_files(1) == write_and_read_files(5)


def test_output_matches_documented_binary_layout(spark, new_folder):
    output_dir = new_folder()
    write_records(make_documents(spark, [(9, "Hello")]), str(output_dir), end_id=70_000)
    payload = struct.pack(
        "<q?BII", 9, True, 4, *encode_with_library_tokenizer("Hello"), 70_000
    )
    length_prefix = struct.pack("<Q", len(payload))
    assert (
        output_dir / "shard-000000.records"
    ).read_bytes() == length_prefix + _compute_masked_crc32c(
        length_prefix
    ) + payload + _compute_masked_crc32c(
        payload
    )
    assert (output_dir / "shard-000000.index").read_bytes() == struct.pack(
        "<QQQ", 0, len(payload) + 16, 2
    )


def test_write_rejects_existing_output_and_read_rejects_corruption(spark, new_folder):
    output_dir = new_folder()
    docs_df = make_documents(spark, [(1, "first"), (2, "second")])
    write_records(docs_df, str(output_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(docs_df, str(output_dir))
    # Simulate corruption by overwriting the end of the shard.
    shard_path = output_dir / "shard-000000.records"
    shard_path.write_bytes(shard_path.read_bytes()[:-6] + b"damage")
    with pytest.raises(PythonException, match="Record 1 of"):
        read_records(spark, str(output_dir)).collect()


def test_empty_input(spark, new_folder):
    output_dir = str(new_folder())
    write_records(make_documents(spark, []), output_dir)
    assert read_records(spark, output_dir).collect() == []
