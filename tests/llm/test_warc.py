"""Tests for writing, normalising and reading WARC archives. All pages and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from pitchside.llm import warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    table,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

_PAGES_SCHEMA = "page_id bigint, url string, html string"


def _make_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n"
        % (record_id, len(block))
    )
    return header + b"Note: folded\r\n Content-Length: 1\r\n\r\n" + block + b"\r\n\r\n"


def _normalise_archives(spark, new_folder, contents: list[bytes]) -> list[tuple]:
    """Normalise each file and return its report and its records, read from the new archive by index offset."""
    output_dir = new_folder()
    source_paths = [new_folder() / "crawl.warc.gz" for _ in contents]
    for source_path, content in zip(source_paths, contents, strict=True):
        source_path.write_bytes(content)
    paths_df = add_conflicting_columns(
        table(
            spark,
            [(None,), *[(str(source_path),) for source_path in source_paths * 2]],
            "path string",
        )
    )
    reports = {
        Path(row.source): row
        for row in warc.normalise_archives(paths_df, str(output_dir)).collect()
    }
    results = []
    for report in map(reports.pop, source_paths):
        data = (output_dir / report.archive).read_bytes()
        index = list(
            map(
                json.loads,
                (output_dir / f"{report.archive}{warc.INDEX_SUFFIX}")
                .read_text()
                .splitlines(),
            )
        )
        assert (
            sum(entry["length"] for entry in index) == len(data)
            and len(index) == report.n_records
        )
        results.append(
            (
                report,
                [
                    gzip.decompress(data[entry["offset"] :][: entry["length"]])
                    for entry in index
                ],
            )
        )
    return results


def test_each_record_is_written_unchanged_as_one_gzip_member(spark, new_folder):
    blocks = [
        b"",
        b"plain",
        _make_warc_record(9, b"within a record"),
        random.Random(0).randbytes(3 * 2**20),
        b"\r\n\r\n",
    ]
    records = [_make_warc_record(i, block) for i, block in enumerate(blocks)]
    archive_bytes = b"".join(records)
    contents = [
        b"".join(map(gzip.compress, members))
        for members in (
            [archive_bytes],
            records,
            [archive_bytes[:9], archive_bytes[9:]],
        )
    ]
    for report, members in _normalise_archives(spark, new_folder, contents):
        assert (report.error, members) == (None, records)


def test_recovers_records_preceding_corruption(spark, new_folder):
    valid_record = _make_warc_record(0, b"good")
    long_record = _make_warc_record(1, random.Random(0).randbytes(10_000))
    corrupt_suffixes = [
        long_record[:-500],
        long_record[:20],
        b"no version\r\n",
        long_record.replace(b"Length: 10000", b"Length: -5"),
    ]
    corrupt_archives = [
        gzip.compress(valid_record + long_record)[:-500],
        *[gzip.compress(valid_record + suffix) for suffix in corrupt_suffixes],
    ]
    *corrupt_results, non_gzip_result, empty_result = _normalise_archives(
        spark, new_folder, [*corrupt_archives, valid_record, b""]
    )
    assert all(
        report.error and members == [valid_record]
        for report, members in corrupt_results
    )
    assert non_gzip_result[0].error and (
        non_gzip_result[1],
        empty_result[1],
        empty_result[0].error,
    ) == ([], [], None)


def _round_trip(spark, new_folder, pages: list[tuple], **write_options):
    base_uri = new_folder().as_uri()
    archives_df = warc.write_archives(
        add_conflicting_columns(table(spark, pages, _PAGES_SCHEMA)),
        f"{base_uri}/whole",
        **write_options,
    )
    assert (
        warc.normalise_archives(archives_df, f"{base_uri}/members")
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    return warc.read_index(spark, f"{base_uri}/members"), f"{base_uri}/members"


@pytest.mark.parametrize("least", [0, 10])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    strained_spark, new_folder, least
):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        *["<p>often</p>"] * 40,
        "rare",
        "rare",
        generate_text(0, 200_000),
        "\r\n\r\nWARC/1.1\r\n",
    ]
    pages = [
        (2**62 - i, f"https://example.org/{i}", html)
        for i, html in enumerate(html_bodies)
    ]
    pages += [
        (None, None, "<p>often</p>"),
        (None, "", "alone"),
        *[(-3, "http://é.example/a b\r\nPage-ID: 1", "x")] * 2,
    ]

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        min_page_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_id is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        refers_to = (
            min_page_id if len(payload) >= least and min_page_id != page_id else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "response" if refers_to is None else "revisit",
                refers_to,
            )
        )
    records_df = warc.fetch_records(
        *_round_trip(strained_spark, new_folder, pages, min_revisit_bytes=least)
    )
    assert to_sorted_tuples(
        warc.page_digests(records_df).collect()
    ) == to_sorted_tuples(expected)


def test_fetches_single_record_by_url(spark, new_folder):
    index_df, archive_dir = _round_trip(
        spark,
        new_folder,
        [(i, f"http://example.org/{i}", f"<b>{i}é") for i in range(50)],
    )
    (record,) = warc.fetch_records(
        index_df.filter("url = 'http://example.org/17'"), archive_dir
    ).collect()
    assert (record.page_id, record.payload.decode()) == (17, "<b>17é")


def test_existing_archives_are_not_overwritten(spark, new_folder):
    pages_df = table(spark, [(1, None, None)], _PAGES_SCHEMA)
    output_dir = str(new_folder())
    warc.write_archives(pages_df, output_dir)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


def test_empty_input(spark, new_folder):
    assert (
        warc.page_digests(
            warc.fetch_records(*_round_trip(spark, new_folder, []))
        ).collect()
        == []
    )
