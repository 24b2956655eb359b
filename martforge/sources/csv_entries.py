"""Parallel CSV record parsing that accounts for every input line.

Spark's built-in parser reads a multiline CSV file in a single task, and one unclosed quote consumes the
rest of the file. This module instead reads files as plain lines, grouped into blocks. Starting from a
file's first line, an entry is the shortest sequence of lines that forms an RFC 4180 record. If no such
sequence starts at a line, that line alone is a malformed entry.

Most lines could appear inside a quoted field; the rest are boundary lines (``is_stop``). A multiline record
spans from a boundary line that opens a field to the next boundary line, provided that one closes the record.
The only state carried between blocks is whether a record is open, derived from a small per-block summary.

The files are re-read at each step rather than copied, so they must not change during a load.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.lookup import lookup
from martforge.operators.skew import fits_broadcast
from martforge.runtime import spill, with_fixed_splits

# Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'
_UNCLOSED_QUOTE = rf'(?:{FIELD},)*+"{_QUOTED_TEXT}\z'
_COMPLETE_RECORD = rf"\A{FIELD}(?:,{FIELD})*+\r?\z"
_OPENS_RECORD = rf"\A{_UNCLOSED_QUOTE}"
_CONTINUES_RECORD = rf'\A{_QUOTED_TEXT}(?:\z|",{_UNCLOSED_QUOTE})'
_CLOSES_RECORD = rf'\A{_QUOTED_TEXT}"(?:,{FIELD})*+\r?\z'

# A compressed file is read as one split, so blocks are also capped by line count.
BLOCK_LINES = 2**19
_BLOCK_KEY = ["file", "split", "block"]


@dataclass(frozen=True)
class CsvFiles:
    """Parsed entries and per-file statistics for the CSV files under a path.

    Attributes:
        entries: ``file``, ``first_line`` (1-based), ``position`` (the line number across all files,
            ordered by path), ``line_count``, ``record`` (without its trailing line ending) and
            ``is_well_formed``.
        lines: The number of ``lines`` in each ``file``, and the text of its ``opening_line``.
    """

    entries: DataFrame
    lines: DataFrame


def read_entries(spark: SparkSession, path: str) -> CsvFiles:
    """Read entries from a file, or recursively from a folder. The result is independent of Spark's file splits."""
    lines_df = _classify_lines(_read_lines(spark, path))
    blocks_df = spill(_summarize_blocks(lines_df))
    numbered_df = _with_line_positions(lines_df, blocks_df)
    if blocks_df.where("may_span").isEmpty():
        entries_df = _single_line_entries(numbered_df)
    else:
        spans_df = spill(_find_multiline_spans(lines_df, blocks_df))
        # If the join needs a shuffle, exclude lines that cannot be part of a multiline record.
        is_candidate = (
            F.lit(True)
            if fits_broadcast(spans_df)
            else F.expr("may_span AND (has_odd_quotes OR NOT is_stop)")
        )
        single_line_df, multiline_df = (
            numbered_df.where(is_candidate).join(spans_df, "position", how)
            for how in ("left_anti", "inner")
        )
        entries_df = _single_line_entries(
            numbered_df.where(~is_candidate).unionByName(single_line_df)
        ).unionByName(_multiline_entries(multiline_df))
    file_stats_df = blocks_df.groupBy("file").agg(
        F.sum("lines").alias("lines"), F.max("opening_line").alias("opening_line")
    )
    return CsvFiles(
        entries_df.withColumn("position", F.expr("earlier_lines + first_line")).drop(
            "earlier_lines"
        ),
        file_stats_df,
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )
    # Fast path: a plain split is enough if all fields are quoted and none contains a quote or line break.
    newline_delimited = F.replace(
        F.substr(record, F.lit(2), F.length(record) - 2), F.lit('","'), F.lit("\n")
    )
    is_quoted_line = (
        record.startswith('"') & record.endswith('"') & ~record.contains("\n")
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            is_quoted_line & ~newline_delimited.contains('"'),
            F.split(newline_delimited, "\n"),
        )
        .otherwise(F.transform(raw_fields, unquote))
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their block and a ``serial`` that increments within it. Both are stable across reads."""
    return (
        with_fixed_splits(spark)
        .read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
        .withColumn("block", F.expr(f"serial div {BLOCK_LINES}"))
    )


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    text = F.col("value")
    has_odd_quotes = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2 == 1
    return lines_df.withColumns(
        {
            "has_odd_quotes": has_odd_quotes,
            "is_stop": has_odd_quotes | ~text.rlike(_CONTINUES_RECORD),
            "opens": has_odd_quotes & text.rlike(_OPENS_RECORD),
            "closes": has_odd_quotes & text.rlike(_CLOSES_RECORD),
        }
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line number offsets and the parser state carried over from earlier blocks.

    A boundary line that cannot open a record resets the state to closed; one that can only open resets it to
    open. One that can both open and close toggles it. The state is therefore the last reset plus later toggles.
    """
    summaries_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.expr("count(*) AS lines"),
        F.expr("min(serial) AS first_serial"),
        F.expr("min_by(value, serial) FILTER (WHERE split = 0) AS first_text"),
        F.expr("max(serial) FILTER (WHERE is_stop) AS last_stop"),
        F.expr("min(serial) FILTER (WHERE is_stop) AS first_stop"),
        F.expr(
            "max(struct(serial, opens)) FILTER (WHERE is_stop AND NOT (opens AND closes)) AS last_plain"
        ),
        F.expr("collect_list(serial) FILTER (WHERE opens AND closes) AS flips"),
        F.expr("bool_or(opens) AS any_opens"),
    )
    # These windows process only one row per block.
    file_window = Window.partitionBy("file").orderBy("split", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_before_reset = (
        "flips_before + size(filter(flips, flip -> flip < last_plain.serial))"
    )
    return (
        summaries_df.withColumn(
            "lines_before", F.zeroifnull(F.sum("lines").over(preceding_window))
        )
        .withColumn(
            "flips_before", F.zeroifnull(F.sum(F.size("flips")).over(preceding_window))
        )
        .withColumn("shift", F.expr("lines_before + 1 - first_serial"))
        .withColumn(
            "unflipped",
            F.last(
                F.expr(f"int(last_plain.opens) + {toggles_before_reset}"), True
            ).over(preceding_window),
        )
        .withColumn(
            "starts_open", F.expr("(zeroifnull(unflipped) + flips_before) % 2 = 1")
        )
        .select(
            *_BLOCK_KEY,
            "lines",
            "shift",
            "starts_open",
            F.expr("starts_open OR any_opens AS may_span"),
            F.max(F.col("last_stop") + F.col("shift"))
            .over(preceding_window)
            .alias("stop_before"),
            "first_stop",
            F.expr(
                "sum(lines) OVER (ORDER BY file, split, block) - lines - lines_before AS earlier_lines"
            ),
            F.when(
                F.col("lines_before") == 0, _strip_line_ending(F.col("first_text"))
            ).alias("opening_line"),
        )
    )


def _with_line_positions(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add block metadata, the ``line`` number within the file and the global ``position`` to each line."""
    joined_df = lookup(
        lines_df,
        blocks_df.drop("opening_line"),
        _BLOCK_KEY,
        "inner",
        spread_by=["serial"],
    )
    return joined_df.selectExpr(
        "*", "serial + shift AS line", "earlier_lines + serial + shift AS position"
    )


def _find_multiline_spans(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the ``position`` of every line in a multiline record, with that record's ``first_line``.

    Only boundary lines that can open or close a record are shuffled, without their text. Any other boundary
    line appears as a gap in the ranks and resets the state to closed.
    """
    boundaries_df = (
        lines_df.where("is_stop")
        .withColumn("rank", F.monotonically_increasing_id())
        .where("opens OR closes")
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("serial")
    # Null immediately after a line that toggles the state; the rank difference then gives the toggle count.
    was_open = """CASE
        WHEN serial = first_stop THEN int(starts_open)
        WHEN NOT (previous.rank <=> rank - 1) THEN 0
        WHEN NOT (previous.opens AND previous.closes) THEN int(previous.opens) END"""
    return (
        _with_line_positions(boundaries_df, blocks_df)
        .withColumn(
            "previous",
            F.lag(F.struct("rank", "line", "opens", "closes")).over(block_window),
        )
        .withColumn(
            "unflipped", F.last(F.expr(f"{was_open} - rank"), True).over(block_window)
        )
        .where("closes AND (unflipped + rank) % 2 = 1")
        .withColumn("first_line", F.coalesce("previous.line", "stop_before"))
        .selectExpr(
            "explode(sequence(earlier_lines + first_line, position)) AS position",
            "first_line",
        )
    )


def _single_line_entries(lines_df: DataFrame) -> DataFrame:
    text = F.col("value")
    location_columns = map(
        F.expr, ["file", "earlier_lines", "line AS first_line", "1L AS line_count"]
    )
    return lines_df.select(
        *location_columns,
        text.rlike(_COMPLETE_RECORD).alias("is_well_formed"),
        _strip_line_ending(text).alias("record"),
    )


def _multiline_entries(lines_df: DataFrame) -> DataFrame:
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
    )
    return lines_df.groupBy("file", "earlier_lines", "first_line").agg(
        F.count("*").alias("line_count"),
        F.lit(True).alias("is_well_formed"),
        _strip_line_ending(text).alias("record"),
    )


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
