"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). An empty bin is filled from the first non-empty bin in a per-bin probe sequence shared by all
documents (optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are stored, and
the similarity estimate is corrected for random collisions (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.llm.common.batches import slice_by_bytes
from martforge.llm.common.hashing import mix64, hash_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits (64 bytes by default).

    Fingerprints are comparable only if they were computed with the same settings.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % 32
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a positive multiple of 32."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the hex-encoded fingerprint of the full text. Null, empty and blank texts share one fingerprint."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return self.of_texts(texts)

        return F.arrow_udf(compute_fingerprints, "string")(text)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))
        shifts = range(1, self.bits)

        def xor_chunks(position: Column) -> Column:
            left, right = (
                F.conv(F.substring(side, position, F.lit(8)), 16, 10).cast("long")
                for side in (first, second)
            )
            return left.bitwiseXOR(right)

        def add_mismatch_count(total: Column, xor_bits: Column) -> Column:
            mismatch_bits = reduce(
                lambda acc, shift: acc.bitwiseOR(F.shiftright(xor_bits, shift)),
                shifts,
                xor_bits,
            )
            return total + F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        diffs = F.transform(
            F.sequence(F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(8)),
            xor_chunks,
        )
        match_rate = 1 - F.aggregate(diffs, F.lit(0), add_mismatch_count) / self.bins
        collision_prob = 0.5**self.bits
        similarity = (match_rate - collision_prob) / (1 - collision_prob)
        return F.when(
            F.isnotnull(first) & F.isnotnull(second), F.greatest(similarity, F.lit(0.0))
        )

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for an Arrow array of texts."""
        fingerprints = []
        for row_slice in slice_by_bytes(texts):
            minima = densify(
                compute_bin_minima(
                    *hash_shingles(texts[row_slice], self.shingle_words), self.bins
                )
            )
            # Rehash with the bin index so that a densified bin's low bits are independent of its source bin's.
            low_bytes = mix64(minima ^ mix64(np.arange(self.bins))).astype(np.uint8)
            low_bits = np.unpackbits(low_bytes[:, :, None], axis=2)[:, :, -self.bits :]
            fingerprints += [
                row.tobytes().hex()
                for row in np.packbits(low_bits.reshape(len(minima), -1), axis=1)
            ]
        return pa.array(fingerprints, pa.string())


def compute_bin_minima(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return the minimum hash in each bin, one row per text. Texts with no shingles get a row of zeros."""
    counts = np.diff(offsets)
    minima = np.full((len(counts), bins), _EMPTY_BIN)
    flat_indices = np.repeat(np.arange(len(counts)) * bins, counts) + (
        (hashes >> 32) * bins >> 32
    ).view(np.int64)
    np.minimum.at(minima.ravel(), flat_indices, hashes >> 1)
    minima[counts == 0] = 0
    return minima


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
    is_filled = minima != _EMPTY_BIN
    dense = minima.copy()
    (rows, columns), n_attempts = np.nonzero(~is_filled), 0
    while len(rows):
        attempts = np.arange(
            n_attempts,
            n_attempts + max(1, min(n_attempts, _PROBE_BATCH_SIZE // len(rows))),
        )
        probe_bins = (
            (mix64(columns[:, None] << 32 | attempts) >> 32) * minima.shape[1] >> 32
        ).view(np.int64)
        hits = is_filled[rows[:, None], probe_bins]
        has_hit = hits.any(axis=1)
        dense[rows[has_hit], columns[has_hit]] = minima[
            rows[has_hit], probe_bins[has_hit, hits[has_hit].argmax(axis=1)]
        ]
        rows = rows[~has_hit]
        columns = columns[~has_hit]
        n_attempts = n_attempts + len(attempts)
    return dense
