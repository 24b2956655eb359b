"""Hashed character n-gram features and TF-IDF weighting, computed over full texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martforge.llm.common.batches import find_run_starts

FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
# The row index and feature index are packed into one 32-bit sort key.
MAX_TEXTS = 2 ** (32 - FEATURE_BITS)
CHARACTERS_AT_ONCE = 2**19

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def count_ngrams(texts: pa.Array, max_n: int) -> SparseRows:
    """Count the hashed character n-grams of length 1 to ``max_n`` in each text.

    Texts are lowercased and padded with a space at each end. Each run of non-letter ASCII characters
    is collapsed to a single space, since numbers and markup carry no information about the language.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"Count at most {MAX_TEXTS} texts at a time.")
    code_points, row_keys = _extract_code_points(texts)
    chunk_counts = [
        _count(
            code_points[start:][: CHARACTERS_AT_ONCE + max_n], row_keys[start:], max_n
        )
        for start in range(0, max(len(code_points), 1), CHARACTERS_AT_ONCE)
    ]
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return SparseRows(
        (keys >> FEATURE_BITS).astype(np.intp),
        (keys & FEATURES - 1).astype(np.intp),
        counts,
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequency and L2-normalize each row."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, values * values)).astype(np.float32)
    return counts._replace(values=values / norms[counts.rows])


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts' concatenated code points, and their row indices shifted into the sort key's high bits."""
    padded = [
        f" {text} "
        for text in pc.utf8_lower(texts.cast(pa.string()).fill_null("")).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    is_separator = (code_points < 128) & (code_points - ord("a") >= 26)
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = ~(is_separator[1:] & is_separator[:-1]) | (
        row_keys[1:] != row_keys[:-1]
    )
    return (
        np.where(is_separator, np.uint32(_SPACE), code_points)[keep_mask],
        row_keys[keep_mask],
    )


def _count(
    code_points: np.ndarray, row_keys: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct sort keys and counts of the n-grams that start in this chunk."""
    hashes = np.ones(min(len(code_points), CHARACTERS_AT_ONCE), np.uint32)
    keys = []
    for offset in range(max_n):
        next_chars = code_points[offset : offset + len(hashes)]
        hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIER
        start_row_keys = row_keys[: len(next_chars)]
        end_row_keys = row_keys[offset : offset + len(next_chars)]
        keys.append(
            (start_row_keys | hashes >> 32 - FEATURE_BITS)[
                start_row_keys == end_row_keys
            ]
        )
    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))
