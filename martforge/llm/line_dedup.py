"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A gram is a short sequence of consecutive lines. In each window of ``min_lines`` lines, the gram with the
smallest hash is selected as a fingerprint, so a run of that length shares a fingerprint with all its duplicates.
Fingerprint matches are extended line by line in both directions, and each resulting passage is joined
only to its first occurrence. This keeps the cost linear no matter how often a run is repeated.

Shorter runs do not fill a window and are fingerprinted directly. This covers individual lines, short runs
that meet the word threshold, and entire texts with fewer than ``min_lines`` lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common.documents import (
    DOC_KEY,
    Workspace,
    get_keyed_texts,
    join_doc_results,
)
from martforge.runtime import spill, workspace


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    min_words: int = 51,
    min_documents: int = 5,
) -> DataFrame:
    """Remove runs of lines from ``text`` that appear in full earlier in the corpus.

    A duplicate run is removed if it has at least ``min_lines`` lines or ``min_words`` words (split on ASCII
    whitespace). Boilerplate (a line of any length found in at least ``min_documents`` documents) is also
    removed, as is any text with exactly the same lines as an earlier one. A line's first occurrence is kept.

    Documents are ordered by id, nulls last. Lines are split on line feeds and compared after trimming
    spaces, tabs and carriage returns. Blank lines neither count towards nor break a run, and are removed
    if they fall inside a removed run. Adds ``removed_runs``, the zero-based ``first`` and ``last`` line
    of each removed run, and ``n_removed_lines``, the total number of lines removed.

    Null texts stay null. Different texts with the same id are ordered by hash. Rows with the same id and
    text count as one document and get the same result, since neither precedes the other.
    """
    repeated_runs = _find_repeated_runs(
        docs, min_lines, gram_lines, min_words, min_documents
    )
    columns = {
        "text": _remove_runs_from_text(docs, repeated_runs),
        "removed_runs": F.coalesce(repeated_runs["runs"], F.array()),
        "n_removed_lines": F.zeroifnull(repeated_runs["n_lines"]),
    }
    return join_doc_results(docs, repeated_runs, columns)


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    min_words: int = 51,
    min_documents: int = 5,
) -> DataFrame:
    """Deduplicate lines like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""
    repeated_runs = _find_repeated_runs(
        docs, min_lines, gram_lines, min_words, min_documents
    )
    text = _remove_runs_from_text(docs, repeated_runs)
    return join_doc_results(
        docs,
        repeated_runs,
        {"text": text},
        keep=repeated_runs["runs"].isNull() | text.rlike(r"\S"),
    )


def _find_repeated_runs(
    docs: DataFrame, min_lines: int, gram_lines: int, min_words: int, min_documents: int
) -> DataFrame:
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be between 1 and min_lines.")
    texts = get_keyed_texts(docs)
    with workspace(docs.sparkSession, "repeated-lines") as materialize:
        fingerprints = materialize(
            winnow(texts, min_lines, gram_lines).unionByName(
                _fingerprint_short_runs(texts, min_lines, min_words)
            )
        )
        duplicate_keys = materialize(
            fingerprints.groupBy("fingerprint")
            .count()
            .where("count > 1")
            .select("fingerprint")
        )
        passages = materialize(
            _extend_matches(
                fingerprints.join(duplicate_keys, "fingerprint", "left_semi")
            )
        )
        return spill(
            _merge_passages(
                _find_duplicate_passages(passages, min_documents, materialize)
            )
        )


def _remove_runs_from_text(docs: DataFrame, repeated_runs: DataFrame) -> Column:
    retained_lines = F.filter(
        F.split(docs["text"], "\n"),
        lambda _, i: ~F.get(repeated_runs["is_removed"], i).eqNullSafe(True),
    )
    return F.when(repeated_runs["runs"].isNull(), docs["text"]).otherwise(
        F.array_join(retained_lines, "\n")
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each text's non-blank ``lines`` as (hash, line number) structs, with per-line word counts in ``words``."""
    numbered_lines = r"transform(split(text, '\n'), (line, number) -> (btrim(line, ' \t\r') AS line, number AS number))"
    return texts.selectExpr(
        *DOC_KEY, f"filter({numbered_lines}, x -> x.line != '') AS filled"
    ).selectExpr(
        *DOC_KEY,
        "transform(filled, x -> (xxhash64(x.line) AS hash, x.number AS number)) AS lines",
        r"transform(filled, x -> regexp_count(x.line, r'\S+')) AS words",
    )


def winnow(texts: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Select fingerprints from keyed texts, each with a ``context`` spanning all windows that contain it.

    ``position`` is the context's offset and ``length`` is the window size, both in non-blank lines.
    """
    max_offset = min_lines - gram_lines
    grams = f"transform(lines, (line, at) -> xxhash64(slice(lines, at + 1, {gram_lines}).hash))"
    starts = f"slice(grams, 1, greatest(size(grams) - {min_lines - 1}, 0))"
    window = f"slice(grams, at + 1, {max_offset + 1})"
    min_indices = f"transform({starts}, (gram, at) -> at + int(array_position({window}, array_min({window}))) - 1)"
    position = f"greatest(chosen - {max_offset}, 0)"
    context = f"slice(lines, {position} + 1, chosen + {min_lines} - {position})"
    entry = (
        f"(grams[chosen] AS fingerprint, {position} AS position, {context} AS context)"
    )
    # Build the structs before exploding, so that each row does not carry a copy of the full lines array.
    return (
        _hash_lines(texts)
        .withColumn("grams", F.expr(grams))
        .selectExpr(
            *DOC_KEY,
            f"inline(transform(array_distinct({min_indices}), chosen -> {entry}))",
        )
        .withColumns({"length": F.lit(min_lines), "kind": F.lit("long")})
    )


def _fingerprint_short_runs(
    texts: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Fingerprint runs shorter than ``min_lines``.

    ``kind`` is ``long`` (at least ``min_words`` words), ``short`` (one line with fewer) or ``whole`` (an entire text).
    """

    def build_entry_sql(position: str, length: str, kind: str) -> str:
        context = f"slice(lines, {position} + 1, {length})"
        return f"""(xxhash64({context}.hash, {kind}) AS fingerprint, {position} AS position,
            {context} AS context, {length} AS length, {kind} AS kind)"""

    kind = f"if(aggregate(slice(words, at + 1, n), 0, (a, b) -> a + b) >= {min_words}, 'long', 'short')"
    lengths = f"filter(sequence(1, {min_lines}), n -> n < {min_lines} AND at + n <= size(lines))"
    runs = f"flatten(transform(lines, (line, at) -> transform({lengths}, n -> (at AS at, n AS n, {kind} AS kind))))"
    eligible_runs = f"filter({runs}, run -> run.n = 1 OR run.kind = 'long')"
    run_entries = f"transform({eligible_runs}, run -> {build_entry_sql('run.at', 'run.n', 'run.kind')})"
    full_text_entry = build_entry_sql("0", "size(lines)", "'whole'")
    entries = f"concat({run_entries}, if(size(lines) BETWEEN 1 AND {min_lines - 1}, array({full_text_entry}), array()))"
    return _hash_lines(texts).selectExpr(*DOC_KEY, f"inline({entries})")


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Expand each match into every passage of ``length`` lines within its context."""
    return matches.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("context") - F.col("length")))
    ).selectExpr(
        *DOC_KEY,
        "kind",
        "slice(context, shift + 1, length).hash AS passage",
        "position + shift AS position",
        "position + shift + length AS end",
        "context[shift].number AS first",
        "context[shift + length - 1].number AS last",
    )


def _find_duplicate_passages(
    passages: DataFrame, min_documents: int, materialize: Workspace
) -> DataFrame:
    """Return passages that start after their first occurrence ends. Short lines qualify only if they are boilerplate."""
    end = F.struct(*DOC_KEY, F.col("end").alias("position"))
    short_line_doc_key = F.when(F.col("kind") == "short", F.struct(*DOC_KEY))
    first_seen = materialize(
        passages.groupBy("passage", "kind")
        .agg(
            F.min(end).alias("earliest_end"),
            F.count_distinct(short_line_doc_key).alias("holders"),
        )
        .where(f"kind != 'short' OR holders >= {min_documents}")
        .drop("holders")
    )
    return passages.join(first_seen, ["passage", "kind"]).where(
        F.struct(*DOC_KEY, "position") >= F.col("earliest_end")
    )


def _merge_passages(passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into runs, with a line mask up to the last removed line."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("position")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    removal_mask = """flatten(transform(runs, (run, at) -> concat(
        array_repeat(false, run.first - coalesce(get(runs, at - 1).last + 1, 0)),
        array_repeat(true, run.last - run.first + 1))))"""
    return (
        passages.withColumn("is_apart", F.col("position") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"),
            F.sum(F.col("last") - F.col("first") + 1).alias("n_lines"),
        )
        .withColumn("is_removed", F.expr(removal_mask))
    )
