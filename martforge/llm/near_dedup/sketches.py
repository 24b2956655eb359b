"""Shingle sets, bottom-k sketches, and in-task comparison of a bounded block of sets.

Each set is a sorted array of 64-bit shingle hashes, so its sketch is simply its first k values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from martforge.llm.common.batches import (
    lengths_to_offsets,
    find_run_starts,
    slice_by_bytes,
    use_small_batches,
)
from martforge.llm.common.hashing import hash_shingles, min_required_hits

_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity for a match, as an integer percentage so that ties are exact.
        sketch_size: Number of smallest hashes retained in each sketch.
        miss_rate: Probability that the sketch filter misses a pair exactly at the threshold.
        block_shingles: Approximate number of shingles a task compares at a time. Does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9
    block_shingles: int = 250_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.sketch_size, self.block_shingles) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and min_percent between 1 and 100."
            )
        if self.min_shared < 1:
            raise ValueError(
                "The sketch is too small to reach this miss rate at this threshold."
            )

    @property
    def min_shared(self) -> int:
        """Minimum number of hashes a true match shares in a full union sketch, subject to ``miss_rate``."""
        return min_required_hits(
            self.sketch_size, self.min_percent / 100, self.miss_rate
        )


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, max_hashes: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit set digest (as two longs) and smallest ``hashes``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                hashes, offsets = hash_shingles(batch["text"][rows], shingle_words)
                sorted_hashes = (
                    np.sort(hashes[start:end].view(np.int64))
                    for start, end in pairwise(offsets)
                )
                sets = [values[find_run_starts(values)] for values in sorted_hashes]
                digests = np.frombuffer(
                    b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
                )
                columns = {
                    "doc_id": batch["doc_id"][rows].cast(pa.int64()),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": digests[::2],
                    "digest_rest": digests[1::2],
                    "hashes": pa.array(
                        [values[:max_hashes] for values in sets], pa.list_(pa.int64())
                    ),
                }
                yield pa.record_batch(columns)

    use_small_batches(docs.sparkSession)
    schema = "doc_id long, n_shingles long, digest long, digest_rest long, hashes array<long>"
    return docs.select("doc_id", "text").mapInArrow(shingle_batches, schema)


def cluster_block(
    ids: np.ndarray, sets: Sequence[np.ndarray], n_probes: int, config: SimilarityConfig
) -> np.ndarray:
    """Label each set with the smallest id in its connected component within the block.

    The first ``n_probes`` sets are compared with the remaining sets, or with each other if none remain.
    Already connected sets are skipped, so a block of near-duplicates takes linear time.
    """
    k = config.sketch_size
    min_shared = config.min_shared
    sizes = np.array([len(hashes) for hashes in sets])
    sketches = np.full((len(sets), k), _MISSING_HASH)
    for sketch, hashes in zip(sketches, sets):
        sketch[: len(hashes)] = hashes[:k]

    labels = ids.copy()
    for probe in range(n_probes):
        start = n_probes if n_probes < len(sets) else probe + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[probe])
        smaller = np.minimum(sizes[candidates], sizes[probe])
        larger = np.maximum(sizes[candidates], sizes[probe])
        candidates = candidates[100 * smaller >= config.min_percent * larger]
        if len(candidates):
            cutoff = min(100 * min_shared, config.min_percent * sizes[probe])
            candidates = candidates[
                100
                * count_shared_in_union_sketch(sets[probe][:k], sketches[candidates])
                >= cutoff
            ]
        if len(candidates):
            overlaps = _intersection_sizes(
                sets[probe], [sets[candidate] for candidate in candidates]
            )
            is_match = 100 * overlaps >= config.min_percent * (
                sizes[candidates] + sizes[probe] - overlaps
            )
            labels_to_merge = labels[[probe, *candidates[is_match]]]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def count_shared_in_union_sketch(
    sketch: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """For each row of k hashes, count how many of the k smallest in its union with ``sketch`` occur in both.

    Dividing by k gives an unbiased estimate of the Jaccard similarity of the full sets.
    """
    n_smaller = np.searchsorted(sketch, candidates)
    is_shared = sketch.take(n_smaller, mode="clip") == candidates
    rank_in_union = (
        n_smaller
        + np.arange(candidates.shape[1])
        - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    return np.count_nonzero(is_shared & (rank_in_union < candidates.shape[1]), axis=1)


def _intersection_sizes(hashes: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
    flattened = np.concatenate(others)
    is_shared = (
        hashes.take(np.searchsorted(hashes, flattened), mode="clip") == flattened
    )
    return np.add.reduceat(
        is_shared,
        lengths_to_offsets([len(other) for other in others])[:-1],
        dtype=np.int64,
    )
