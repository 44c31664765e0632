"""Tests for WARC round trips, third-party archives and pushdown. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import shutil
from itertools import pairwise

import pytest

from adtally.llm import queries
from adtally.llm.warc_records import (
    encode_record,
    align_to_member_boundaries,
    read_records,
)
from adtally.llm.warc_source import read_warc, write_warc
from adtally.llm.web_archive import build_archive_index, archive_pages
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_stored_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_index(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
            )
        )
    return expected


def make_plain_record(record_type: str, uri: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {uri}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archived_pages_query_returns_all_pages(spark, medium_dir):
    expected = expected_index(read_stored_rows(medium_dir, "pages", "page_id", "html"))
    assert_same_rows(queries.archived_pages(spark, medium_dir), expected)


def test_archive_handles_skewed_payloads_and_edge_cases(spark, as_if_large, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS * 2,
        *["<p>hot</p>\r\n\r\nWARC/1.1\r\n"] * 60,
        prose(1, 500_000),
    ]
    pages = [*enumerate(bodies), (3, bodies[3]), (79, bodies[79]), (None, bodies[79])]
    urls = [None, "http://example.com/é\r\nWARC-Type: forged"]
    rows = [(page_id, urls[i % 2], html) for i, (page_id, html) in enumerate(pages)]
    archive_pages(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(tmp_path),
        min_revisit_bytes=4,
    )
    archives = list(tmp_path.glob("*.warc.gz"))
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"\r\nWARC-Type: ")
        for path in archives
    ) == len(pages)
    # Simulate an uncommitted file left behind by a lost executor.
    shutil.copy(archives[0], tmp_path / "adtally-lost.warc.gz")
    assert_same_rows(
        build_archive_index(spark, str(tmp_path)), expected_index(pages, 4)
    )


def test_files_are_rolled_and_split(spark, tmp_path):
    records_df = spark.range(0, 300, 1, 1).selectExpr(
        "'resource' AS record_type", "id AS page_id", "X'00ff' AS payload"
    )
    write_warc(records_df, str(tmp_path), fileBytes=20_000, splitBytes=2000)
    result_df = read_warc(
        spark, str(tmp_path), "page_id bigint, payload binary", partitionBytes=9000
    )
    assert result_df.rdd.getNumPartitions() > len(list(tmp_path.glob("*.gz"))) > 1
    assert_same_rows(
        result_df.filter("page_id NOT IN (1, 2) AND page_id < 4"),
        [(0, b"\x00\xff"), (3, b"\x00\xff")],
    )
    assert_same_rows(result_df, [(page_id, b"\x00\xff") for page_id in range(300)])
    assert (
        len(
            result_df.filter("page_id < 4")
            .union(result_df)
            .union(result_df.filter("page_id > 297"))
            .collect()
        )
        == 306
    )


def test_reads_third_party_archives(spark, tmp_path):
    records = [
        make_plain_record("request", "a", prose(1, 90_000).encode()),
        make_plain_record("resource", "b", b"WARC/1.0\r\n"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    predicate = "record_type != 'request' AND refers_to IS NULL AND target_uri NOT IN ('x', 'y') AND length(payload) > 0"
    result_df = read_warc(spark, str(tmp_path), where=predicate)
    assert_same_rows(
        result_df.select("target_uri", "content_length", "payload"),
        [("b", 10, b"WARC/1.0\r\n")] * 3,
    )


def make_nested_archive(level: int) -> list[bytes]:
    """Build gzip members where every third contains a nested archive, shorter or longer than a DEFLATE stored block."""
    random_bytes = random.Random(1).randbytes
    inner_members = [
        gzip.compress(make_plain_record("resource", "inner", random_bytes(900)))
        for _ in range(150)
    ]
    blocks = [
        random_bytes(i * 500) if i % 3 else b"".join(inner_members[: 5 * i + 1])
        for i in range(31)
    ]
    return [
        gzip.compress(make_plain_record("resource", str(uri), block), level)
        for uri, block in enumerate(blocks)
    ]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("step", [7001, 100_000])
def test_arbitrary_splits_read_each_outer_record_once(level, step):
    members = b"".join(make_nested_archive(level))
    for archive in (
        members,
        gzip.decompress(members),
        gzip.compress(gzip.decompress(members), level),
    ):
        file = io.BytesIO(archive)
        splits = [
            align_to_member_boundaries(file, *offsets)
            for offsets in pairwise([*range(0, len(archive), step), len(archive)])
        ]
        uris = [
            record.headers["warc-target-uri"]
            for split in splits
            for record in read_records(file, *split)
        ]
        assert uris == list(map(str, range(31)))


def test_range_ending_inside_gzip_member_raises():
    with pytest.raises(ValueError, match="runs past offset 9"):
        list(read_records(io.BytesIO(make_nested_archive(6)[0]), 0, 9))


def test_large_third_party_archive_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(make_nested_archive(6)))
    partitions = (
        read_warc(spark, str(tmp_path), "target_uri string", partitionBytes=250_000)
        .rdd.glom()
        .collect()
    )
    assert sum(map(bool, partitions)) > 3 and [
        row.target_uri for partition in partitions for row in partition
    ] == list(map(str, range(31)))


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # The end of the first record is corrupted on purpose.
    corrupt_record = (
        encode_record({"WARC-Type": "request"}, prose(1, 90_000).encode(), 1)[:-900]
        + b"\xff" * 900
    )
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "resource"}, b"fine", 1)
    )
    filtered_df = read_warc(
        spark, str(tmp_path), where="record_type LIKE 'res%' AND content_length < 9"
    ).select("payload")
    assert_same_rows(filtered_df, [(b"fine",)])
    assert "record_type" not in get_final_plan(filtered_df).partition("BatchScan")[0]
    assert read_warc(spark, str(tmp_path), "record_type string").count() == 2
    with pytest.raises(Exception, match="cannot read .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert build_archive_index(spark, str(tmp_path)).collect() == []
