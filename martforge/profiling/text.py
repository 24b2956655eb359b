"""Text column profiling: lengths, type inference, timestamp coverage, and word and character frequencies."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, percent
from martforge.functions.text import WHITE_SPACE
from martforge.functions.times import parse_time
from martforge.operators.dedup import top_n_per_group
from martforge.profiling.columns import SLOT, ColumnSet

TOP_N_WORDS = 100
LIKELY_TYPE_PERCENT = 95
KINDS = ("integer", "decimal", "time", "text")
# Unicode general categories. Control, format and unassigned characters match none of these.
CHARACTER_CLASSES = {
    "upper_case_letter": r"\p{Lu}",
    "lower_case_letter": r"\p{Ll}",
    "other_letter": r"\p{L}",
    "mark": r"\p{M}",
    "number": r"\p{N}",
    "punctuation": r"\p{P}",
    "symbol": r"\p{S}",
    "separator": r"\p{Z}",
}


def length_stats(columns: ColumnSet) -> DataFrame:
    """Compute length statistics, in code points, for each text column.

    The built-in exact median uses little memory here: it buffers only the distinct lengths, and
    k distinct lengths require about k * k / 2 characters of input.
    """
    text_columns = columns.texts()
    length_counts = (
        text_columns.weighted_cells()
        .groupBy(SLOT, F.length("text").alias("length"))
        .agg(F.sum("rows").alias("count"))
    )
    stats = (
        length_counts.where("length IS NOT NULL")
        .groupBy(SLOT)
        .agg(
            F.expr("sum(count) AS value_count"),
            F.expr("sum(count) FILTER (WHERE length = 0) AS empty_count"),
            F.expr("sum(count * length) AS total_length"),
            F.expr("min(length) AS min_length"),
            F.expr("sum(count * length) / sum(count) AS mean_length"),
            F.expr("percentile(length, 0.5, count) AS median_length"),
            F.expr("max(length) AS max_length"),
        )
    )
    return text_columns.one_row_each(stats).fillna(
        0, ["value_count", "empty_count", "total_length"]
    )


def infer_text_types(columns: ColumnSet) -> DataFrame:
    """Infer each text column's type by counting its integer, decimal and timestamp values.

    ``inferred_type`` requires every non-null value to match, as schema inference does;
    ``likely_type`` tolerates a few mismatches.
    """
    text_columns = columns.texts()
    text = F.col("text")
    value_type = (
        F.when(
            text.rlike(DECIMAL_PATTERN),
            F.when(text.rlike(INTEGER_PATTERN), "integer").otherwise("decimal"),
        )
        .when(parse_time(text).isNotNull(), "time")
        .when(text.isNotNull(), "text")
    )
    type_counts = (
        text_columns.weighted_cells()
        .groupBy(SLOT, value_type.alias("kind"))
        .agg(F.sum("rows").alias("count"))
    )
    counts = type_counts.groupBy(SLOT).agg(
        *(
            F.expr(f"sum(count) FILTER (WHERE kind = '{name}') AS {name}_count")
            for name in KINDS
        )
    )
    types = {
        "inferred_type": _infer_type_at_threshold(100),
        "likely_type": _infer_type_at_threshold(LIKELY_TYPE_PERCENT),
    }
    return text_columns.one_row_each(counts).fillna(0).withColumns(types)


def _infer_type_at_threshold(required_percent: int) -> Column:
    integer_count, decimal_count, time_count, text_count = (
        F.col(f"{kind}_count") for kind in KINDS
    )
    threshold = (
        integer_count + decimal_count + time_count + text_count
    ) * required_percent
    return (
        F.when(threshold == 0, "text")
        .when(integer_count * 100 >= threshold, "integer")
        .when((integer_count + decimal_count) * 100 >= threshold, "decimal")
        .when(time_count * 100 >= threshold, "time")
        .otherwise("text")
    )


def time_coverage(columns: ColumnSet) -> DataFrame:
    """Compute the range, distinct days and midnight count of each column's valid timestamp strings."""
    timestamps = columns.weighted_cells().select(
        SLOT, "rows", parse_time(F.col("text")).alias("moment")
    )
    daily_stats = timestamps.groupBy(SLOT, F.expr("date(moment) AS day")).agg(
        F.expr("sum(rows) FILTER (WHERE moment IS NOT NULL) AS times"),
        F.expr("min(moment) AS earliest"),
        F.expr("max(moment) AS latest"),
        F.expr(
            "sum(rows) FILTER (WHERE moment = cast(date(moment) AS timestamp_ntz)) AS midnights"
        ),
    )
    stats = daily_stats.groupBy(SLOT).agg(
        F.expr("sum(times) AS valid_count"),
        F.expr("count(day) AS distinct_days"),
        F.expr("min(earliest) AS earliest"),
        F.expr("max(latest) AS latest"),
        F.expr("datediff(max(day), min(day)) AS span_days"),
        F.expr("sum(midnights) AS midnight_count"),
    )
    return columns.one_row_each(stats).fillna(
        0, ["valid_count", "distinct_days", "midnight_count"]
    )


def frequent_words(columns: ColumnSet, top_n: int = TOP_N_WORDS) -> DataFrame:
    """Return each column's most frequent words after lowercasing, splitting on whitespace and trimming punctuation."""
    cells = columns.weighted_cells().where("text IS NOT NULL")
    tokens = cells.withColumn(
        "piece", F.explode(F.split(F.lower("text"), f"[{WHITE_SPACE}]+"))
    )
    words = tokens.withColumn(
        "word", F.btrim("piece", F.lit(string.punctuation))
    ).where("word <> ''")
    counts = words.groupBy(SLOT, "word").agg(F.sum("rows").alias("word_count"))
    top_words = top_n_per_group(counts, [SLOT], [F.desc("word_count"), "word"], top_n)
    return columns.label(
        _with_share(
            top_words.select(SLOT, "position", "word", "word_count"),
            counts,
            "word_count",
        )
    )


def characters(columns: ColumnSet) -> DataFrame:
    """Count each code point's occurrences and the rows containing it, per column.

    Each distinct string is split only once.
    """
    distinct_strings = (
        columns.value_counts()
        .where("text <> ''")
        .withColumn("spelling", F.split("text", ""))
    )
    weighted_chars = distinct_strings.selectExpr(
        SLOT,
        "stack(2, spelling, rows, 0L, array_distinct(spelling), 0L, rows) AS (letters, uses, holders)",
    )
    counts = (
        weighted_chars.select(
            SLOT, F.explode("letters").alias("letter"), "uses", "holders"
        )
        .groupBy(SLOT, F.ascii("letter").alias("code_point"))
        .agg(F.sum("uses").alias("char_count"), F.sum("holders").alias("row_count"))
    )
    return columns.label(
        counts.withColumn(
            "share_pct",
            F.expr(f"100D * char_count / sum(char_count) OVER (PARTITION BY {SLOT})"),
        )
    )


def character_classes(columns: ColumnSet) -> DataFrame:
    """Compute the distinct code points, occurrences and share of each character class per column."""
    # ``char`` only supports values up to 255, so decode the code point from its four UTF-32 bytes.
    character = F.decode(F.unhex(F.lpad(F.hex("code_point"), 8, "0")), "UTF-32")
    matches = (
        F.when(character.rlike(pattern), name)
        for name, pattern in CHARACTER_CLASSES.items()
    )
    return (
        characters(columns)
        .groupBy(
            "table_name",
            "column_name",
            F.coalesce(*matches, F.lit("other")).alias("character_class"),
        )
        .agg(
            F.count("*").alias("code_points"),
            *(F.sum(name).alias(name) for name in ("char_count", "share_pct")),
        )
    )


def _with_share(
    top_counts: DataFrame, all_counts: DataFrame, count_column: str
) -> DataFrame:
    totals = all_counts.groupBy(SLOT).agg(F.sum(count_column).alias("total"))
    joined_df = top_counts.join(F.broadcast(totals), SLOT)
    return joined_df.withColumn(
        "share_pct", percent(F.col(count_column), F.col("total"))
    ).drop("total")
