"""Sort one bucket of suffixes and detect repeats from the sorted order. A token here is eight bytes."""

from collections.abc import Iterator, Sequence

import numpy as np

from martforge.llm.common.batches import lengths_to_offsets, concat_ranges
from martforge.llm.suffix_dedup.anchors import get_anchor_length


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each range of rows is partitioned three ways around a pivot token, and only the equal partition advances
    to the next token. Each step is vectorized across all active ranges.
    """
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(tokens)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = tokens[order[positions], depths[range_ids]]
        pivots = values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted string's longest common prefix (LCP) length with its predecessor."""
    lengths = np.array([len(string) for string in strings])
    # The last token holds the length as a tiebreaker, so a string sorts before its zero-padded extensions.
    padded = (
        np.array(strings, f"S{8 * (lengths.max() // 8 + 2)}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    tokens = padded.view(">u8")
    tokens[:, -1] = lengths
    order = multikey_quicksort(tokens)

    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


class SuffixBucket:
    """Segments whose suffixes, starting at their anchors, form a contiguous range of the global sort order.

    Two windows are equal if their text matches far enough both after and before their anchors. A forward sort
    gives the equivalence classes for the text after the anchor, and a reverse sort those for the text before it.
    """

    def __init__(
        self, segments: Sequence[bytes], leads: Sequence[int], window_bytes: int
    ):
        anchor_length = get_anchor_length(window_bytes)
        order, lcp = sort_strings([data[lead:] for data, lead in zip(segments, leads)])
        rev_order, rev_lcp = sort_strings(
            [segments[i][: leads[i] + anchor_length][::-1] for i in order.tolist()]
        )
        self._leads = np.array(leads)
        self._window_bytes = window_bytes

        lcp_with_first = np.minimum.accumulate(np.append(window_bytes, lcp[1:]))
        lcp_with_last = np.minimum.accumulate(np.append(window_bytes, lcp[:0:-1]))[::-1]
        self._edge_bytes = np.maximum(lcp_with_first, lcp_with_last)[np.argsort(order)]

        # Column c represents the window that starts c bytes before the segment's anchor.
        self._repeated = np.zeros(
            (len(segments), window_bytes - anchor_length + 1), bool
        )
        self._first_of_kind = np.zeros_like(self._repeated)
        max_columns = self._leads[order]
        min_columns = (
            max_columns
            + window_bytes
            - np.array([len(data) for data in segments])[order]
        )
        rev_ranks = np.argsort(rev_order)
        for column in range(self._repeated.shape[1]):
            positions = np.flatnonzero(
                (min_columns <= column) & (column <= max_columns)
            )
            class_ids = np.cumsum(lcp < window_bytes - column)[positions] << 32
            class_ids |= np.cumsum(rev_lcp < column + anchor_length)[
                rev_ranks[positions]
            ]
            class_order = np.argsort(class_ids, kind="stable")
            rows = order[positions[class_order]]
            is_first = np.diff(class_ids[class_order], prepend=-1, append=-1) != 0
            self._first_of_kind[rows[is_first[:-1]], column] = True
            self._repeated[rows[~(is_first[:-1] & is_first[1:])], column] = True

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """Return ``(segment, start, end)`` for each run of windows that occur more than once in the bucket."""
        rows, columns = np.nonzero(
            np.diff(self._repeated, axis=1, prepend=False, append=False)
        )
        rows, leads = rows[::2], self._leads[rows[::2]]
        starts = leads - columns[1::2] + 1
        ends = leads - columns[::2] + self._window_bytes
        return zip(rows.tolist(), starts.tolist(), ends.tolist())

    def boundary_windows(self) -> Iterator[tuple[int, int]]:
        """Return ``(segment, start)`` for one occurrence of each distinct window that may also be in another bucket.

        From the anchor onward, these windows match the bucket's first or last suffix.
        """
        rows, columns = np.nonzero(self._witnesses())
        return zip(rows.tolist(), (self._leads[rows] - columns).tolist())

    def boundary_prefixes(self) -> Iterator[tuple[int, int]]:
        """Return ``(segment, length)`` for segment prefixes that together cover all boundary windows."""
        rows = np.flatnonzero(self._witnesses().any(axis=1))
        return zip(rows.tolist(), (self._leads + self._edge_bytes)[rows].tolist())

    def _witnesses(self) -> np.ndarray:
        at_boundary = (
            np.arange(self._repeated.shape[1])
            >= self._window_bytes - self._edge_bytes[:, None]
        )
        return self._first_of_kind & at_boundary
