"""Tests for suffix-based substring deduplication against a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martforge.llm import queries
from martforge.llm.suffix_dedup.bucket import sort_strings
from martforge.llm.suffix_dedup.repeats import remove_repeats
from tests.llm.corpus import CLASHING_NAMES, documents, random_text
from tests.support.compare import assert_same_rows


def reference_suffix_dedup(texts, min_length):
    """Yield the removed spans and remaining bytes of each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if counts[hash(data[i : i + min_length])] > 1:
                removed[i : i + min_length] = True
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed.tobytes())
        ]
        yield spans, np.frombuffer(data, np.uint8)[~removed].tobytes()


def assert_matches_reference(spark, rows, min_length, **options):
    result = remove_repeats(documents(spark, rows), min_length, **options)
    assert result.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "removed_spans",
        "kept_bytes",
    ]
    expected = [
        (row[0], *ref)
        for row, ref in zip(
            rows, reference_suffix_dedup([text for _, text in rows], min_length)
        )
    ]
    assert_same_rows(result.select("doc_id", "removed_spans", "kept_bytes"), expected)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), max_size=20).map(bytes),
        min_size=1,
        max_size=30,
    )
)
def test_multikey_quicksort_orders_strings_and_finds_common_prefixes(strings):
    order, lcp_lengths = sort_strings(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings)
    assert lcp_lengths.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])),
    ]


def test_sample_matches_reference(spark, sample, sample_documents):
    sizes = [len(row["text"].encode()) for row in sample_documents]
    reference = reference_suffix_dedup([row["text"] for row in sample_documents], 400)
    expected = [
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, size, (spans, kept_bytes) in zip(sample_documents, sizes, reference)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)


@pytest.mark.parametrize("length", [1, 12, 15])
def test_random_texts_across_many_buckets(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_reference(
        spark, list(enumerate([*texts, "é"])), length, bucket_bytes=1_000
    )


def test_frequent_passages_near_length_threshold_across_many_buckets(
    spark, as_if_large
):
    rng, rows = random.Random(0), []
    for size in (39, 40, 41, 90):
        passage = rng.randbytes(size).hex()[:size]
        for _ in range(50):
            prefix, suffix = (
                "".join(rng.choices("uvwxyz", k=rng.randrange(30))) for _ in range(2)
            )
            rows.append((len(rows), prefix + passage + suffix))
    assert_matches_reference(spark, rows, 40, bucket_bytes=1_500)


def test_edge_case_rows_periodic_texts_and_long_text(spark):
    passage = random_text(60, "passage")
    other_passage = random_text(70, "other")
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (4, "short"),
            (None, passage),
            (None, random_text(80, "no id")),
        ],
        *[(5, other_passage)] * 4,
        *[
            (5, random_text(90, "same id")),
            (6, "a" * 400),
            (7, "b" * 401),
            (8, "xy" * 70_000),
            (9, "<" + "€ñ" * 90 + ">"),
        ],
        (10, random_text(40_000, "head") + passage + random_text(40_000, "tail")),
    ]
    assert_matches_reference(spark, rows, 400)


def test_empty_table(spark):
    assert_matches_reference(spark, [], 400)
