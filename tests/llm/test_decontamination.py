"""Tests for benchmark decontamination against brute-force containment over all item-document pairs."""

import random
import re

import pyarrow.parquet as pq
import pytest

from martforge.llm import decontamination, queries
from martforge.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import documents, random_text, table, words
from tests.support.compare import assert_same_rows

RESULT = ["doc_id", "contaminated", "item_ids", "containment"]
ITEMS = "item_id long, text string"


def brute_force_contamination(rows, items, min_percent=80):
    def get_shingles(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(tokens[shift:] for shift in range(5))))

    item_shingles = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := get_shingles(text))
    ]
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        matches = [
            (item_id, len(shingle_set & doc_shingles), len(shingle_set))
            for item_id, shingle_set in item_shingles
        ]
        matches = [
            (item_id, overlap / size)
            for item_id, overlap, size in matches
            if 100 * overlap >= min_percent * size
        ]
        item_ids = sorted({item_id for item_id, _ in matches if item_id is not None})
        yield doc_id, bool(matches), item_ids, max(
            (containment for _, containment in matches), default=0.0
        )


def test_sample_matches_brute_force(spark, sample, sample_documents):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    ]
    expected = list(
        brute_force_contamination(
            [(row["doc_id"], row["text"]) for row in sample_documents], items
        )
    )
    assert 5 < sum(row[1] for row in expected) < 100
    assert_same_rows(queries.benchmark_contamination(spark, sample), expected)


@pytest.mark.parametrize(("percent", "broadcast_entries"), [(80, 10**6), (50, 0)])
def test_containment_threshold_across_item_sizes(
    spark, as_if_large, monkeypatch, percent, broadcast_entries
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    items = [
        (size, random_text(size, size))
        for size in (5, 6, 7, 9, 14, 20, 21, 36, 69, 104, 504, 3_004)
    ]
    rng, rows = random.Random(0), []
    for size, text in items:
        min_words = -(-(size - 4) * percent // 100) + 4
        for length in (min_words - 1, min_words, size):
            start = rng.randrange(size - length + 1)
            excerpt = " ".join(text.split()[start : start + length])
            rows.append(
                (
                    len(rows),
                    f"{random_text(rng.randrange(50), len(rows) + 0.5)} {excerpt}",
                )
            )
    flagged_df = flag_contaminated(
        documents(spark, rows),
        table(spark, ITEMS, items),
        ContainmentConfig(min_percent=percent),
    )
    expected = list(brute_force_contamination(rows, items, percent))
    assert [row[1] for row in expected] == [False, True, True] * len(items)
    assert_same_rows(flagged_df.select(*RESULT), expected)


def test_handles_edge_cases_and_long_text(spark):
    item_words = words(12, "item")
    null_id_text = random_text(9, "nameless")
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "-".join(item_words)),
        (3, None),
        (4, "too few"),
        (None, null_id_text),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "too few"),
            (None, ",\n".join(item_words).upper()),
            (4, null_id_text),
            (4, null_id_text),
        ],
        *[
            (4, random_text(9, "clean")),
            (
                5,
                f"{random_text(100_000, 'head')} {' '.join(item_words)} {random_text(100_000, 'tail')}",
            ),
        ],
    ]
    docs_df = documents(spark, rows)
    benchmark_df = table(spark, ITEMS, items)
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df).select(*RESULT),
        brute_force_contamination(rows, items),
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [*rows[:3], rows[6]])


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, random_text(9, 1))]), table(spark, ITEMS, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), table(spark, ITEMS, [(1, random_text(9, 1))])
        ).count()
        == 0
    )


def test_signature_length_grows_per_partition_up_to_miss_rate_bound():
    assert ContainmentConfig().signature_lengths()[:9] == [3, 3, 3, 4, 6, 9, 15, 18, 18]
