"""Tests for hashing, batching and connected components."""

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martforge.llm.common.batches import slice_by_bytes
from martforge.llm.common.components import connected_components
from martforge.llm.common.hashing import hash_shingles, min_required_hits
from martforge.runtime import workspace
from tests.llm.corpus import table

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \t\n\x0b\x1f\xa0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, offsets = hash_shingles(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts
    ]
    counts = [max(len(words) - width + 1, bool(words)) for words in tokenized]
    shingles = [
        tuple(words[i : i + width])
        for words, count in zip(tokenized, counts)
        for i in range(count)
    ]
    assert [end - start for start, end in pairwise(offsets)] == counts
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


@given(TEXTS, st.integers(1, 300))
def test_slices_cover_every_row_once(texts, max_bytes):
    slices = slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


def test_min_required_hits_is_binomial_quantile():
    # For X ~ Binomial(4, 0.5), P(X = 0) = 1/16 and P(X <= 1) = 5/16.
    assert [
        min_required_hits(4, 0.5, miss_rate) for miss_rate in (0.06, 0.07, 0.31, 0.32)
    ] == [0, 1, 1, 2]
    assert min_required_hits(10, 1.0, 1e-9) == 10


@pytest.mark.parametrize("shuffle", [False, True])
def test_connected_components_of_chain_star_and_ring(spark, shuffle):
    nodes = list(range(-20, 130))
    if shuffle:
        random.Random(1).shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:140]
    ring = nodes[140:]
    edges = [
        *pairwise(chain),
        *((node, star[-1]) for node in star),
        *pairwise(ring * 2),
    ]
    with workspace(spark, "test") as store:
        actual = dict(
            connected_components(table(spark, "a long, b long", edges), store).collect()
        )
    assert actual == {
        node: min(component)
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    }


def test_connected_components_of_sparse_random_graph(spark, as_if_large):
    rng = random.Random(2)
    edges, roots = [rng.choices(range(400), k=2) for _ in range(260)], list(range(400))
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    with workspace(spark, "test") as store:
        actual = sorted(
            map(
                tuple,
                connected_components(
                    table(spark, "a long, b long", edges), store
                ).collect(),
            )
        )
    assert actual == [(node, root) for node, root in enumerate(roots) if node != root]
