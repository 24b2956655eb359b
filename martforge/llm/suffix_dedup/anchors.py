"""Select which suffixes to sort, using minimizers as anchors.

A window is a substring of the minimum repeat length. Its anchor is its quarter-length substring with the
smallest hash, taking the leftmost on a tie. This depends only on the window's bytes, so identical windows
have their anchors at the same offset, and only suffixes that start at an anchor need sorting.
Adjacent windows usually share an anchor; the byte range they cover together is a segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martforge.llm.common.batches import (
    find_run_starts,
    flatten_text_bytes,
    use_small_batches,
)
from martforge.llm.common.hashing import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_spans,
)

WINDOW_BATCH_SIZE = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


def get_anchor_length(window_bytes: int) -> int:
    """Return the anchor length in bytes. Longer anchors match less often by chance but produce more segments."""
    return max(window_bytes // 4, 1)


def find_segments(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return each keyed text's segments: ``start``, ``end``, anchor offset (``lead``) and anchor ``fingerprint``.

    Periodic text produces runs of identical segments. Only the first of each run is returned, with
    ``repeated_until`` set to the end of the last. For all other segments, ``repeated_until`` is 0.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_text_bytes(batch["text"])
            offsets = range(0, len(data) - window_bytes + 1, WINDOW_BATCH_SIZE)
            parts = [
                _find_batch_segments(offset, data, bounds, window_bytes)
                for offset in offsets
            ]
            if parts:
                cols = {
                    name: np.concatenate([part[name] for part in parts])
                    for name in parts[0]
                }
                rows = cols.pop("row")
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(rows),
                        "version": batch["version"].take(rows),
                        **cols,
                    }
                )

    use_small_batches(texts.sparkSession)
    schema = "doc long, version long, start long, end long, lead long, repeated_until long, fingerprint long"
    return texts.mapInArrow(segment_batches, schema)


def _find_batch_segments(
    offset: int, data: np.ndarray, bounds: np.ndarray, window_bytes: int
) -> dict[str, np.ndarray]:
    """Find segments for the batch of windows at ``offset``. ``bounds`` holds the text boundaries in ``data``."""
    data, bounds = (
        data[offset : offset + WINDOW_BATCH_SIZE + window_bytes - 1],
        bounds - offset,
    )
    anchors = _find_window_anchors(data, window_bytes)
    breaks = np.concatenate(
        [find_run_starts(anchors), bounds, bounds - window_bytes + 1]
    )
    starts = np.unique(breaks[(breaks >= 0) & (breaks < len(anchors))])
    ends = np.append(starts[1:], len(anchors)) + window_bytes - 1
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = ends <= bounds[rows + 1]
    starts, ends, rows = starts[in_bounds], ends[in_bounds], rows[in_bounds]

    leads = anchors[starts] - starts
    fingerprints = hash_spans(
        data, starts + leads, np.full(len(starts), get_anchor_length(window_bytes))
    ).view(np.int64)
    is_run_start = np.ones(len(starts), bool)
    for index in np.flatnonzero(
        ~np.diff([rows, fingerprints, leads, ends - starts]).any(axis=0)
    ).tolist():
        segment, next_segment = (
            data[starts[i] : ends[i]].tobytes() for i in (index, index + 1)
        )
        is_run_start[index + 1] = segment != next_segment
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.flatnonzero(np.roll(is_run_start, -1))

    text_starts = bounds[rows[run_starts]]
    return {
        "row": rows[run_starts],
        "start": starts[run_starts] - text_starts,
        "end": ends[run_starts] - text_starts,
        "lead": leads[run_starts],
        "repeated_until": np.where(
            run_ends > run_starts, ends[run_ends] - text_starts, 0
        ),
        "fingerprint": fingerprints[run_starts],
    }


def _find_window_anchors(data: np.ndarray, window_bytes: int) -> np.ndarray:
    anchor_length = get_anchor_length(window_bytes)
    n_positions = len(data) - anchor_length + 1
    n_candidates = window_bytes - anchor_length + 1
    chunks = sliding_uint64(data) & LOW_BYTE_MASKS[min(anchor_length, 8)]
    # Hashing three chunks per candidate is enough to order the candidates pseudorandomly.
    hashes = np.zeros(n_positions, np.uint64)
    for offset in np.linspace(0, max(anchor_length - 8, 0), 3, dtype=int):
        hashes ^= hashes >> 29
        hashes += chunks[offset : offset + n_positions]
        hashes *= GOLDEN_RATIO_64
    minima = hashes & ~_POSITION_MASK | np.arange(n_positions, dtype=np.uint64)

    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)
