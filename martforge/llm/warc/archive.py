"""Write pages to a web archive, look up captures, and read records by byte range.

An archive is a folder accessible to all executors through ``pyarrow.fs``. ``records`` contains the WARC
files, with one gzip member per record. ``index`` contains one line per capture: URL key, page id,
timestamp, record type, payload digest, file, offset and length.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common.batches import map_rows
from martforge.llm.common.documents import Workspace, split_by_bloom_filter
from martforge.llm.warc.index import search_index, write_index
from martforge.llm.warc.members import MemberReader, MemberWriter
from martforge.llm.warc.records import (
    Page,
    format_record,
    parse_record,
    payload_digest,
    url_key,
)
from martforge.runtime import workspace

COMPRESSION_LEVEL = 3
# Captures are grouped into file splits of this size. Each split is read by one task in offset order.
READ_BYTES = 2**20
CAPTURE_COLUMNS = {
    "url_key": "string",
    "page_id": "long",
    "captured_at": "string",
    "record_type": "string",
    "payload_digest": "string",
    "file": "string",
    "offset": "long",
    "length": "long",
}
_NULL_ID_PLACEHOLDER = "-"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 2**30,
    block_lines: int = 3_000,
) -> None:
    """Write and index one WARC record per (``page_id``, ``url``, ``html``) row in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response and the rest as revisits. Null ids sort last, ties are broken by URL, and exact
    duplicates of the response row are also written as responses. Null HTML becomes an empty payload.
    A null or empty URL is read back as null. Spaces, control characters and non-ASCII characters in
    URLs are percent-encoded.

    Args:
        captured_at: Timestamp for all records. Defaults to the current time.
        max_file_bytes: File size at which a task rolls over to a new file.
        block_lines: Number of captures per index block. Searches read whole blocks.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        row = next(rows, None)
        while row:
            writer, captures = MemberWriter(f"{folder}/records", COMPRESSION_LEVEL), []
            while row and (not captures or writer.size < max_file_bytes):
                page_id, url, payload, is_revisit, *original_fields = row
                page = Page(page_id, url)
                digest = payload_digest(payload)
                record_type, original = (
                    ("revisit", Page(*original_fields))
                    if is_revisit
                    else ("response", None)
                )
                byte_range = writer.append(
                    format_record(page, payload, digest, date, original)
                )
                captures.append(
                    (f"{_page_prefix(page)}{date} {record_type} {digest}", *byte_range)
                )
                row = next(rows, None)
            file = writer.finish(".warc.gz")
            yield from (
                (f"{capture} {file} {offset} {length}",)
                for capture, offset, length in captures
            )

    with workspace(pages.sparkSession, "archive") as store:
        lines = store(
            map_rows(
                _mark_revisits(pages, min_revisit_bytes, store),
                write_files,
                "line string",
            )
        )
        write_index(lines, f"{folder}/index", block_lines)


def find_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Return the captures for each distinct (``page_id``, ``url``) pair, with the ``CAPTURE_COLUMNS`` schema."""
    page_keys = pages.selectExpr("bigint(page_id)", "url")
    prefixes = map_rows(
        page_keys,
        lambda rows: ((_page_prefix(Page(*row)),) for row in rows),
        "prefix string",
    )
    return find_captures(prefixes, folder)


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return all captures of each ``url``, including URL variants with the same canonical key."""
    prefixes = map_rows(
        urls.select("url"),
        lambda rows: ((url_key(url) + " ",) for (url,) in rows),
        "prefix string",
    )
    return find_captures(prefixes, folder)


def find_captures(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return captures whose keys start with each distinct ``prefix``, e.g. ``org,example`` for a whole domain."""
    lines = search_index(prefixes.select("prefix").distinct(), f"{folder}/index")
    return lines.select(F.split("line", " ").alias("fields")).select(
        *(
            F.get("fields", i).try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(CAPTURE_COLUMNS.items())
        )
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each (``file``, ``offset``, ``length``) location, verifying payload digests.

    Revisits have a null ``payload``; ``refers_to`` and ``refers_to_url`` identify the page that stores it.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        with MemberReader(f"{folder}/records") as reader:
            for location in rows:
                record_type, page, digest, payload, original = parse_record(
                    reader.read(*location)
                )
                yield *page, record_type, digest, payload, *(original or (None, None))

    # Pin the partition count, or Spark would coalesce based on the size of the byte-range rows, not the records.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = captures.select("file", "offset", "length").repartition(
        tasks, "file", F.expr(f"offset div {READ_BYTES}")
    )
    schema = (
        "page_id long, url string, record_type string, payload_digest string, payload binary, "
        "refers_to long, refers_to_url string"
    )
    return map_rows(
        ranges.sortWithinPartitions("file", "offset"), read_partition, schema
    )


def _mark_revisits(
    pages: DataFrame, min_revisit_bytes: int, store: Workspace
) -> DataFrame:
    """Return each page with its payload, an ``is_revisit`` flag, and the original page's id and URL."""
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256 instead of the WARC payload digest.
    payloads = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn(
            "page", F.struct(F.isnull("page_id").alias("is_last"), "page_id", "url")
        )
    )
    duplicates = store(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    candidates, unmatched = split_by_bloom_filter(
        payloads, payloads["content"], duplicates.select("content")
    )
    return (
        candidates.join(duplicates.hint("merge"), "content", "left")
        .unionByName(unmatched, True)
        .selectExpr(
            "page_id",
            "url",
            "payload",
            "coalesce(page != original, false) AS is_revisit",
            "original.page_id AS original_id",
            "original.url AS original_url",
        )
    )


def _page_prefix(page: Page) -> str:
    return f"{url_key(page.url)} {_NULL_ID_PLACEHOLDER if page.page_id is None else page.page_id} "
