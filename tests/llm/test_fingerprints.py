"""Tests for fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from martforge.llm.common.hashing import mix64, hash_shingles
from martforge.llm.fingerprints import Fingerprinter, compute_bin_minima, densify
from tests.llm.corpus import documents, random_text, table, words


def compute_similarities(spark, fingerprinter, pairs):
    pairs_df = table(
        spark,
        "at long, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    pairs_df = pairs_df.withColumns(
        {column: fingerprinter.fingerprint(column) for column in "ab"}
    )
    return [
        similarity
        for _, similarity in sorted(
            pairs_df.select("at", fingerprinter.likeness("a", "b")).collect()
        )
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shingles", [6, 1_500])
def test_similarity_is_unbiased_for_sparse_and_dense_texts(spark, bits, shingles):
    # The texts in each pair share two thirds of their shingles, so the Jaccard similarity is 0.5.
    word_lists = [words(shingles * 4 // 3 + 4, seed) for seed in range(100)]
    pairs = [
        (" ".join(tokens[: shingles + 4]), " ".join(tokens[-shingles - 4 :]))
        for tokens in word_lists
    ]
    similarities = compute_similarities(spark, Fingerprinter(bits=bits), pairs)
    assert (
        np.mean(similarities) == pytest.approx(0.5, abs=0.02)
        and np.std(similarities) < 0.07
    )


def test_similarity_of_identical_unrelated_empty_and_long_texts(spark):
    head = random_text(100_000, "head")
    pairs = [
        (head, head),
        ("One\ntwo", "one two"),
        (None, " "),
        (random_text(300, 1), random_text(300, 2)),
        ("", "word"),
    ]
    *similarities, prefix_similarity = compute_similarities(
        spark,
        Fingerprinter(),
        [*pairs, (head, f"{head} {random_text(100_000, 'tail')}")],
    )
    assert similarities[:3] == [1, 1, 1] and all(
        0 <= similarity < 0.12 for similarity in similarities[3:]
    )
    assert prefix_similarity == pytest.approx(0.5, abs=0.12)


def test_fingerprint_is_independent_of_batch():
    texts = [None, "a", random_text(3, 1), random_text(50, 2), "", random_text(50, 2)]
    fingerprinter = Fingerprinter()
    batched = fingerprinter.of_texts(pa.array(texts)).to_pylist()
    assert batched == [
        fingerprinter.of_texts(pa.array([text], pa.string()))[0].as_py()
        for text in texts
    ]
    assert {len(fingerprint) for fingerprint in batched} == {128}


def test_densify_fills_empty_bins_from_first_non_empty_probe():
    minima = compute_bin_minima(
        *hash_shingles(pa.array([random_text(5, 1), random_text(30, 2)]), 5), 64
    )
    for sparse, dense in zip(minima, densify(minima)):
        is_filled = sparse < 2**63
        for index in range(64):
            probes = [index, *(mix64(index << 32 | np.arange(3_000)) >> 58)]
            assert (
                dense[index]
                == sparse[next(probe for probe in probes if is_filled[probe])]
            )


def test_empty_table_and_null_fingerprints(spark):
    fingerprinter = Fingerprinter()
    assert (
        documents(spark, []).select(fingerprinter.fingerprint("text")).collect() == []
    )
    assert documents(spark, [(1, None)]).select(
        fingerprinter.likeness("text", "text")
    ).first() == (None,)
