"""Vectorized 64-bit hashing of byte strings and word shingles."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martforge.llm.common.batches import (
    lengths_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit integers, so each output bit depends on all input bits."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of ``data``. Each hash depends only on the span's bytes."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_chunks = (
            chunks[starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks ^ mix64(offsets)), lengths_to_offsets(counts)[:-1]
        )
    return mix64(hashes)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offsets into them.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle; a null text or one with no words yields none.
    """
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, text_offsets = flatten_text_bytes(pc.ascii_lower(padded_texts))
    word_boundaries = np.flatnonzero(
        np.diff((data == 32) | (data - 9 <= 4), prepend=True)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad after each text so that a short text's shingle does not include words from the next text.
    word_offsets = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(word_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends - starts
    )
    shingles = word_hashes[: word_offsets[-1]].copy()
    for shift in range(1, width):
        shingles *= GOLDEN_RATIO_64
        shingles += word_hashes[shift : shift + word_offsets[-1]]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        shingles[concat_ranges(word_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def min_required_hits(num_hashes: int, hit_prob: float, miss_rate: float) -> int:
    """Return the highest MinHash hit threshold with a false negative rate of at most ``miss_rate`` at ``hit_prob``."""
    cumulative_prob = 0.0
    for hits in range(num_hashes):
        cumulative_prob += (
            math.comb(num_hashes, hits)
            * hit_prob**hits
            * (1 - hit_prob) ** (num_hashes - hits)
        )
        if cumulative_prob > miss_rate:
            return hits
    return num_hashes
