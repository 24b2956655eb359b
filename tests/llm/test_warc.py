"""Tests that WARC archives round-trip exactly, both with a standard gzip reader and through their index."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martforge.llm import queries
from martforge.llm.warc.archive import (
    find_captures,
    find_pages,
    find_urls,
    read_records,
    write_archive,
)
from martforge.llm.warc.index import ShardSearcher, search_index, write_index
from martforge.llm.warc.members import MemberReader
from martforge.llm.warc.records import (
    Page,
    format_record,
    parse_record,
    payload_digest,
    url_key,
)
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows

PAGES = (
    "page_id long, url string, html string, payload string, content string, page string"
)
# Synthetic payload that mimics a WARC record boundary.
FORGED_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://user@blog.example.org.:8080", "org,example,blog:8080)/"),
        ("http://example.org/é x\r\n", "org,example)/%c3%a9%20x%0d%0a"),
        ("no url", "no%20url"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_sample_with_duplicates_and_nulls(spark, sample, tmp_path, as_if_large):
    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    pages += [
        {"page_id": -i, "url": None, "html": [None, "", pages[0]["html"]][i % 3]}
        for i in range(1, 130)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    first_id_by_payload = {}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record = ("revisit", first_id) if first_id < page_id else ("response", None)
        expected.append((page_id, len(payload), sha1(payload), *record))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).drop("url"), expected)


def test_edge_case_rows_round_trip_and_files_are_standard_warc(spark, tmp_path):
    long_html = "<p>ñ</p>" * 500_000
    url = "http://example.org/"
    rows = [
        (None, url, FORGED_WARC_RECORD),
        *[(3, url, FORGED_WARC_RECORD)] * 2,
        (4, "a b", "x"),
        (5, "", "x"),
        (6, url, long_html),
    ]
    pages = table(spark, PAGES, rows)
    archive_dir = str(tmp_path / "archive")
    write_archive(
        pages,
        archive_dir,
        datetime(2024, 5, 6, tzinfo=UTC),
        min_revisit_bytes=2,
        max_file_bytes=1,
        block_lines=2,
    )

    records = read_records(find_pages(pages, archive_dir), archive_dir)
    assert_same_rows(
        records.select("page_id", "url", "payload", "refers_to"),
        [
            *[(None, url, None, 3), *[(3, url, FORGED_WARC_RECORD.encode(), None)] * 2],
            *[
                (4, "a%20b", b"x", None),
                (5, None, b"x", None),
                (6, url, long_html.encode(), None),
            ],
        ],
    )
    assert (
        find_urls(
            table(spark, "url string", [("https://www.example.org",), ("absent",)]),
            archive_dir,
        ).count()
        == 4
    )
    assert (
        find_captures(
            table(spark, "prefix string", [("",), (None,)]), archive_dir
        ).count()
        == 6
    )
    for file in Path(archive_dir, "records").iterdir():
        data = gzip.decompress(file.read_bytes())
        assert (
            data.startswith(b"WARC/1.1\r\nWARC-Type: re")
            and b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in data
        )


def test_prefix_search_matches_full_scan_when_duplicate_lines_span_blocks(
    spark, tmp_path, as_if_large
):
    lines = [f"key{i * 7 % 500:03} {i % 2}" for i in range(1_500)] + ["key250 0"] * 100
    write_index(table(spark, "line string", zip(lines)), str(tmp_path), block_lines=7)
    prefixes = ["", "a", "key0", "key000 ", "key250", "key499 1", "key4999", "z"]
    matches = search_index(table(spark, "prefix string", zip(prefixes)), str(tmp_path))
    assert_same_rows(
        matches,
        [
            (prefix, line)
            for prefix in prefixes
            for line in lines
            if line.startswith(prefix)
        ],
    )


def test_lookup_reads_one_directory_and_one_block(spark, tmp_path, monkeypatch):
    write_index(
        table(spark, "line string", [(f"{i:05} x",) for i in range(5_000)]),
        str(tmp_path),
        block_lines=50,
    )
    _, *shard = min(
        tuple(row.values()) for row in pq.read_table(tmp_path / "shards").to_pylist()
    )
    with MemberReader(str(tmp_path / "blocks")) as reader:
        read_calls, original_read = [], reader.read
        monkeypatch.setattr(
            reader,
            "read",
            lambda *args: read_calls.append(args) or original_read(*args),
        )
        assert list(ShardSearcher(reader).lines("00123 ", *shard)) == ["00123 x"]
    assert len(read_calls) == 2


def test_rejects_corrupt_records():
    record = format_record(
        Page(1, None),
        b"payload",
        payload_digest(b"payload"),
        "2024-05-06T00:00:00Z",
        None,
    )
    # Simulated corruption: one truncated record and one with a modified payload byte.
    for corrupt_record in (record[:-1], record.replace(b"\npayload", b"\nPayload")):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_empty_table(spark, tmp_path):
    pages = table(spark, PAGES, [])
    write_archive(pages, str(tmp_path))
    assert (
        read_records(
            find_urls(table(spark, "url string", [("a",)]), str(tmp_path)),
            str(tmp_path),
        ).count()
        == 0
    )
