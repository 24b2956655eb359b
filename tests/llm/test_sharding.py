"""Tests that shards contain each row exactly once, respect the size limit, and split only when oversized."""

import zlib
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from martforge.llm import queries
from martforge.llm.sharding import (
    KEY_BITS,
    assign_shards,
    partition_shards,
    write_shards,
)
from tests.llm.corpus import documents, random_text, table
from tests.support.compare import assert_same_rows


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.n_bytes
    return sizes


def assert_split_only_when_oversized(sizes, max_bytes):
    for shard in sizes:
        assert not any(other.startswith(shard) for other in sizes if other != shard)
        assert (
            shard == "s"
            or sum(
                size for other, size in sizes.items() if other.startswith(shard[:-1])
            )
            > max_bytes
        )


def test_sample_round_trips_through_shards(
    spark, sample, sample_documents, monkeypatch
):
    monkeypatch.setattr(queries, "SHARD_BYTES", 160_000)
    rows = queries.document_shards(spark, sample).collect()
    texts = [
        (row["doc_id"], row["text"].encode(), row["lang"] + row["source"])
        for row in sample_documents
    ]
    expected = [
        (doc_id, 2 * 8 + len(text) + len(labels), zlib.crc32(text))
        for doc_id, text, labels in texts
    ]
    assert_same_rows(
        [(row.doc_id, row.n_bytes, row.text_crc32) for row in rows], expected
    )
    assert (
        max(shard_sizes(rows).values()) <= 160_000
        and len({row.depth for row in rows}) > 1
    )
    assert_split_only_when_oversized(shard_sizes(rows), 160_000)


def test_splits_hot_key_and_preserves_shard_prefixes_as_data_grows(spark, as_if_large):
    rows = [
        (None if seed % 3 == 0 else seed, random_text(seed % 20 + 1, seed))
        for seed in range(900)
    ]
    before, after = (
        assign_shards(documents(spark, subset), ["doc_id"], 9_000).collect()
        for subset in (rows[:500], rows)
    )
    sizes = shard_sizes(after)
    shard_by_text = {row.text: row.shard for row in after}
    assert (
        len(after) == 900
        and max(sizes.values()) <= 9_000
        and max(map(len, sizes)) > KEY_BITS
    )
    assert_split_only_when_oversized(sizes, 9_000)
    assert all(shard_by_text[row.text].startswith(row.shard) for row in before)


def test_shards_map_one_to_one_to_partitions(spark):
    docs_df = documents(
        spark, [(seed, random_text(20, seed)) for seed in range(300)]
    ).selectExpr("doc_id", "text AS number")
    sharded_df = partition_shards(docs_df, ["doc_id"], 3_000)
    assert_same_rows(sharded_df, assign_shards(docs_df, ["doc_id"], 3_000))
    shards, partition_ids = zip(
        *set(sharded_df.selectExpr("shard", "spark_partition_id()").collect())
    )
    assert (
        len(set(shards))
        == len(set(partition_ids))
        == len(shards)
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_unsplittable_rows_get_dedicated_shards(spark, tmp_path):
    rows = [
        (1, "x" * 1_000_000),
        *[(2, "copy")] * 50,
        (3, None),
        (4, ""),
        (4, "same id"),
    ]
    docs_df = documents(spark, rows)
    written_df = write_shards(docs_df, str(tmp_path / "shards"), ["doc_id"], 1_000)
    assert_same_rows(written_df.drop("n_bytes", "shard"), docs_df)
    written_rows = written_df.collect()
    oversized = [
        shard for shard, size in shard_sizes(written_rows).items() if size > 1_000
    ]
    assert sorted(
        [row.doc_id for row in written_rows if row.shard == shard]
        for shard in oversized
    ) == [[1], [2] * 50]
    assert len(list(Path(tmp_path).glob("shards/shard=*/*.parquet"))) == len(
        shard_sizes(written_rows)
    )


def test_estimates_size_of_mixed_types_and_overwrites_output_columns(spark):
    schema = "key string, day date, tags array<string>, counts map<string,int>, shard int, n_bytes string"
    df = table(
        spark, schema, [("é", date(2020, 1, 1), ["a"], [("b", 1)], 7, "x"), (None,) * 6]
    )
    # 2 bytes for the string, 8 for the date, plus the JSON-encoded sizes of the array and the map.
    assert_same_rows(
        assign_shards(df, ["key"]).select("n_bytes", "shard"),
        [(2 + 8 + 5 + 7, "s"), (0, "s")],
    )


def test_handles_empty_table_and_rejects_too_small_max_bytes(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), ["doc_id"]).count()
        == 0
    )
    with pytest.raises(ValueError, match="max_bytes"):
        assign_shards(documents(spark, [(1, "x" * 2**21)]), ["doc_id"], 1)
