"""Exact substring deduplication: find and remove repeated byte strings.

1. Split texts into segments around anchors. An anchor that occurs only once cannot be part of a repeat.
2. Range-partition the remaining anchors' suffixes by their leading bytes, using sampled bounds. Each
   partition is a bucket of bounded size, sorted with multikey quicksort.
3. Identical windows can straddle a bucket boundary, and a very common passage can fill many buckets.
   Boundary windows are therefore repartitioned by the reversed bytes preceding their anchors. The few
   distinct windows that land on a boundary again are compared directly.

Hashes are only used to prune candidates. Window equality is always confirmed by comparing bytes.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common.batches import map_rows, slice_by_bytes
from martforge.llm.common.documents import (
    DOC_KEY,
    Workspace,
    get_keyed_texts,
    split_by_bloom_filter,
    join_doc_results,
)
from martforge.llm.suffix_dedup.anchors import get_anchor_length, find_segments
from martforge.llm.suffix_dedup.bucket import SuffixBucket
from martforge.runtime import setting, spill, workspace

# Suffixes are long keys, so sample fewer than Spark's default when computing range bounds.
SAMPLES_PER_BUCKET = 16
_SEGMENT_SCHEMA = "doc long, version long, start long, end long, lead long, data binary"
_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 8 * 2**20
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text with all repeated substrings removed.

    A byte is removed if it belongs to a substring of length ``min_bytes`` that also occurs elsewhere, in
    the same document or another. All occurrences are removed. Spans are maximal, sorted, half-open
    ``[start, end)`` intervals and may split a multibyte character. Null text is treated as empty. Each
    row is a separate document regardless of its id, so duplicate rows count as repeats.

    Args:
        bucket_bytes: Segment bytes sorted per task. A task needs about ten times this much memory.
            Increase it for a large corpus to reduce the task count. It does not affect the result.
    """
    if min(min_bytes, bucket_bytes) < 1:
        raise ValueError("min_bytes and bucket_bytes must be positive.")
    with workspace(docs.sparkSession, "repeats") as store:
        spans_df = spill(
            _merge_spans(
                _find_repeated_spans(
                    get_keyed_texts(docs), min_bytes, bucket_bytes, store
                )
            )
        )
    spans = F.coalesce(spans_df["spans"], F.array())
    kept_bytes = F.arrow_udf(_remove_spans, "binary")(docs["text"], spans)
    return join_doc_results(
        docs, spans_df, {"removed_spans": spans, "kept_bytes": kept_bytes}
    )


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, bucket_bytes: int, store: Workspace
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""

    def run_sort_pass(df: DataFrame, sizing_df: DataFrame, is_final: bool) -> DataFrame:
        (total_bytes,) = sizing_df.selectExpr("coalesce(sum(end - start), 1)").first()
        with setting(
            df.sparkSession,
            "spark.sql.execution.rangeExchange.sampleSizePerPartition",
            SAMPLES_PER_BUCKET,
        ):
            return store(
                _sort_and_find_repeats(
                    df, math.ceil(total_bytes / bucket_bytes), window_bytes, is_final
                )
            )

    segments = store(find_segments(texts, window_bytes))
    periodic = segments.where("repeated_until > 0").select(
        *DOC_KEY, "start", F.col("repeated_until").alias("end")
    )
    duplicate_fingerprints = store(
        segments.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    candidates = store(
        segments.join(duplicate_fingerprints, "fingerprint", "left_semi").select(
            *_SPAN_COLUMNS, "lead"
        )
    )

    forward_df = run_sort_pass(
        _attach_segment_bytes(candidates, texts), candidates, is_final=False
    )
    reversed_segments = forward_df.where("data IS NOT NULL")
    backward_df = run_sort_pass(reversed_segments, reversed_segments, is_final=True)
    # Each bucket emits a given window at most once.
    bucket_count = F.count("*").over(Window.partitionBy("data"))
    cross_bucket = (
        backward_df.where("data IS NOT NULL")
        .withColumn("holders", bucket_count)
        .where("holders > 1")
    )
    reversed_spans = (
        backward_df.where("data IS NULL")
        .select(*_SPAN_COLUMNS)
        .union(cross_bucket.select(*_SPAN_COLUMNS))
    )
    restored_spans = reversed_spans.select(*DOC_KEY, -F.col("end"), -F.col("start"))
    return periodic.union(
        forward_df.where("data IS NULL").select(*_SPAN_COLUMNS)
    ).union(restored_spans)


def _attach_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        prev_key, occurrences = None, 0
        for doc, version, data, offsets in rows:
            prev_key, occurrences = (doc, version), (
                occurrences + 1 if (doc, version) == prev_key else 1
            )
            # Duplicate rows share one result, and two occurrences are enough to detect the repeat.
            if occurrences <= 2:
                yield from (
                    (doc, version, start, end, lead, data[start:end])
                    for start, end, lead in offsets
                )

    offsets_df = segments.groupBy(*DOC_KEY).agg(
        F.collect_set(F.array("start", "end", "lead")).alias("places")
    )
    candidate_texts, _ = split_by_bloom_filter(
        texts, texts["doc"], segments.select("doc")
    )
    joined = candidate_texts.join(offsets_df.hint("merge"), DOC_KEY)
    return map_rows(
        joined.select(*DOC_KEY, F.col("text").cast("binary"), "places"),
        extract_segments,
        _SEGMENT_SCHEMA,
    )


def _sort_and_find_repeats(
    segments: DataFrame, num_buckets: int, window_bytes: int, is_final: bool
) -> DataFrame:
    """Return each bucket's repeats (rows with null ``data``) and its unresolved boundary candidates.

    In the final pass, the candidates are individual windows. In the first pass, they are reversed
    segments, with their bytes in reverse order and their offsets negated.
    """

    def sort_bucket(rows: Iterator[tuple]) -> Iterator[tuple]:
        columns = list(zip(*rows))
        if not columns:
            return
        docs, versions, starts, _, leads, data = columns
        bucket = SuffixBucket(data, leads, window_bytes)
        for i, start, end in bucket.repeats():
            yield docs[i], versions[i], starts[i] + start, starts[i] + end, None, None
        if is_final:
            for i, start in bucket.boundary_windows():
                end = start + window_bytes
                yield docs[i], versions[i], starts[i] + start, starts[
                    i
                ] + end, None, data[i][start:end]
        else:
            for i, length in bucket.boundary_prefixes():
                reversed_data = data[i][:length][::-1]
                lead = len(reversed_data) - leads[i] - get_anchor_length(window_bytes)
                yield docs[i], versions[i], -starts[i] - len(reversed_data), -starts[
                    i
                ], lead, reversed_data

    # Spark samples the range bounds. Position is the tiebreaker, so identical suffixes can span partitions.
    suffix = F.substring("data", F.col("lead").cast("int") + 1, F.lit(window_bytes))
    return map_rows(
        segments.repartitionByRange(num_buckets, suffix, *DOC_KEY, "start"),
        sort_bucket,
        _SEGMENT_SCHEMA,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove(data: bytes, doc_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends))

    data = texts.fill_null("").cast(pa.binary())
    chunks = [
        pa.array(map(remove, data[rows].to_pylist(), spans[rows].to_pylist()))
        for rows in slice_by_bytes(data)
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()
