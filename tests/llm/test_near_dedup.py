"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from martforge.llm import queries
from martforge.llm.near_dedup.groups import drop_near_duplicates, group_near_duplicates
from martforge.llm.near_dedup.sketches import (
    SimilarityConfig,
    count_shared_in_union_sketch,
)
from tests.llm.corpus import documents, random_text, words
from tests.support.compare import assert_same_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(rows, width, min_percent):
    def get_shingles(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [
        (doc_id, {hash(shingle) for shingle in get_shingles(text)})
        for doc_id, text in rows
    ]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, hashes_a), (b, hashes_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if roots[a] != roots[b] and (100 + min_percent) * len(
            hashes_a & hashes_b
        ) >= min_percent * (len(hashes_a) + len(hashes_b)):
            low, high = sorted([roots[a], roots[b]])
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return [
        (doc_id, len(hashes), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, hashes in shingle_sets
    ]


def apply_random_edits(original, num_edits, seed):
    edited, rng = list(original), random.Random(seed)
    for word in words(num_edits, ("edit", seed)):
        edited[rng.randrange(len(edited))] = word
    return edited


def test_sample_matches_brute_force(spark, sample, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert_same_rows(
        queries.near_duplicates(spark, sample), brute_force_groups(rows, 3, 85)
    )


def test_large_clusters_stay_connected_across_blocks(spark, as_if_large):
    original = words(150, "original")
    passage = words(80, "passage")
    variants = [apply_random_edits(original, seed % 9, seed) for seed in range(120)]
    derived_variants = [
        apply_random_edits(tokens, 2, -seed)
        for seed, tokens in enumerate(variants[::3], start=1)
    ]
    shared_prefix_docs = [passage + words(seed % 25, seed) for seed in range(100)]
    texts = [
        " ".join(tokens) for tokens in variants + derived_variants + shared_prefix_docs
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_groups(rows, 5, 80)
    assert 20 < len({root for _, _, root, _ in expected}) < len(rows) - 100
    assert_same_rows(
        group_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_shingles=2_000)
        ),
        expected,
    )


def test_handles_edge_cases_threshold_boundary_and_long_text(spark):
    base = words(24, "tie")
    long_text = words(150_000, "long")
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (None, "Two words"),
            (5, "two\nWORDS"),
            (6, "two words"),
        ],
        *[
            (7, "É"),
            (8, "é"),
            (9, random_text(30, "a")),
            (9, random_text(30, "a")),
            (9, random_text(30, "b")),
            (-9, random_text(30, "b")),
        ],
        # A Jaccard similarity of 16/20 is exactly at the threshold; 12/16 is below it.
        *[(10, " ".join(base)), (11, " ".join(base[:20])), (12, " ".join(base[:16]))],
        *[
            (13, " ".join(long_text)),
            (14, " ".join(apply_random_edits(long_text, 500, 0))),
            (15, "so " * 50_000),
        ],
    ]
    expected = brute_force_groups(rows, 5, 80)
    assert {(11, 16, 10, False), (12, 12, 12, True), (14, 149_996, 13, False)} <= set(
        expected
    )
    assert_same_rows(group_near_duplicates(documents(spark, rows)), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(4, "a b"), (3, "a b"), (3, "a b"), (5, None), (None, "a b"), (6, "c")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, "a b"), (5, None), (None, "a b"), (6, "c")],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_union_sketch_counts_only_bottom_k_values():
    candidate_sketches = np.array([[1, 3, 5, 7], [2, 3, 4, 7], [8, 9, 10, 11]])
    assert count_shared_in_union_sketch(
        np.array([1, 3, 5, 7]), candidate_sketches
    ).tolist() == [4, 1, 0]


def test_rejects_sketch_size_too_small_for_miss_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(min_percent=10, sketch_size=8)
