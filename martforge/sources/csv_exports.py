"""Load CSV exports into staging tables with minimal transformation.

An export is a single file or a folder of part files with the same header. All columns are preserved.
Every line, except headers and empty lines, is either staged or written to the quarantine table.
"""

import csv
import logging
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions.numbers import parse_number
from martforge.operators.combine import nested_literal
from martforge.operators.rules import ValidationResult, report_violations
from martforge.runtime import map_concurrently
from martforge.sources.csv_entries import FIELD, CsvFiles, read_entries, split_fields
from martforge.sources.files import Files
from martforge.sources.schemas import EXPORTS, LOADED_AT, SCHEMAS, SOURCE_ROW
from martforge.sources.store import Store

log = logging.getLogger(__name__)

# Null markers written by spreadsheets and DataFrame libraries. Matched case-sensitively against the whole field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
MALFORMED = "record:malformed"
FIELD_COUNT = "record:field_count"
# Sample size for type inference. Columns inferred as strings from the sample are excluded from the full scan.
PREVIEW_ENTRIES = 1_000


class ExportError(Exception):
    """Raised when an export is missing, lacks required columns or cannot be read."""


def tokens_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace ``MISSING_TOKENS`` values with null in the given string columns."""
    tokens = nested_literal(MISSING_TOKENS, "array<string>")
    return df.withColumns(
        {
            name: F.when(~F.array_contains(tokens, F.col(name)), F.col(name))
            for name in columns
        }
    )


def export_paths(
    folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the paths of the nine exports in a folder; ``file_names`` overrides the default ``<table>.csv``."""
    file_names = file_names or {}
    if unknown_tables := file_names.keys() - EXPORTS.keys():
        raise ExportError(f"There is no table {', '.join(sorted(unknown_tables))}")
    return {
        table: f"{folder}/{file_names.get(table, f'{table}.csv')}" for table in EXPORTS
    }


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores an export's raw corrupt records. It is created only when needed."""
    return f"{table}_quarantine"


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new folder of part files that round-trip losslessly through ``stage_csv``."""
    # Without quoting, a null row in a single-column table would be a blank line, which readers skip.
    rows.write.options(**DIALECT, quoteAll=True).csv(path, compression=compression)


def stage_exports(
    paths: Mapping[str, str], store: Store, strict: bool = False
) -> dict[str, ValidationResult]:
    """Check that all exports exist, then overwrite their staging tables concurrently."""
    require_exports(store.spark, paths)
    validations = map_concurrently(
        store.spark,
        lambda table: stage_export(table, paths[table], store, strict),
        paths,
    )
    return dict(zip(paths, validations))


def require_exports(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise ``ExportError`` listing the affected tables if any export is missing."""
    files = Files(spark)
    if missing_exports := [
        f"{table} ({path})" for table, path in paths.items() if not files.exists(path)
    ]:
        raise ExportError(f"No export for {', '.join(missing_exports)}")


def stage_export(
    table: str, path: str, store: Store, strict: bool = False, **note
) -> ValidationResult:
    """Run ``stage_csv`` for a marketplace table using its declared schema."""
    declared_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    return stage_csv(table, path, store, declared_types, strict, **note)


def stage_csv(
    table: str,
    path: str,
    store: Store,
    declared_types: Mapping[str, str] | None = None,
    strict: bool = False,
    **note,
) -> ValidationResult:
    """Overwrite a staging table with all rows and columns of a CSV export, adding a load timestamp.

    Column names come from the header; blank or duplicate names are suffixed with their position. Columns in
    ``declared_types`` are required and cast to the given SQL type, except that a missing ``source_row`` is filled
    with line numbers. Other columns are inferred as bigint, double or boolean if all values match, else string.

    Malformed records are quarantined with their file and line number. Records with the wrong field count or
    values that fail to cast are staged with nulls, and also copied to quarantine if they have extra fields.
    All violations are counted and logged; in strict mode they abort the load and leave the table unchanged.
    """
    require_exports(store.spark, {table: path})
    files, declared_types = read_entries(store.spark, path), declared_types or {}
    header, total_lines = _header(table, files)
    if missing_columns := [
        name for name in declared_types if name not in (*header, SOURCE_ROW)
    ]:
        raise ExportError(
            f"The export of {table} lacks the columns {', '.join(missing_columns)}"
        )
    if not header:
        raise ExportError(f"The export of {table} has no header")

    # Use SQL-safe column aliases until the final projection.
    aliases = {name: f"field_{index}" for index, name in enumerate(header)}
    entries_df = _with_fields(files.entries, list(aliases.values()))
    types = {
        aliases[name]: data_type
        for name, data_type in declared_types.items()
        if name in aliases
    }
    violation_conditions = {
        MALFORMED: "NOT is_well_formed",
        FIELD_COUNT: f"size(fields) != {len(header)}",
        **{
            f"{name}:type": f"{field} IS NOT NULL AND {_cast_sql(field, types[field])} IS NULL"
            for name, field in aliases.items()
            if types.get(field, "string") != "string"
        },
    }
    types |= _infer_column_types(
        entries_df, [field for field in aliases.values() if field not in types]
    )
    column_exprs = {SOURCE_ROW: "position"} if SOURCE_ROW in declared_types else {}
    column_exprs |= {
        name: _cast_sql(field, types[field]) for name, field in aliases.items()
    } | {LOADED_AT: "now()"}

    observation = Observation()
    metric_exprs = [
        "count(fields)",
        "sum(line_count)",
        *(f"count_if({condition})" for condition in violation_conditions.values()),
    ]
    observed_df = entries_df.observe(
        observation, F.expr(f"array({', '.join(metric_exprs)}) AS counts")
    )
    with store.load(**note) as load:
        load.replace(
            table,
            observed_df.where("fields IS NOT NULL")
            .selectExpr(*column_exprs.values())
            .toDF(*column_exprs),
        )
        row_count, lines_in_entries, *violation_counts = observation.get["counts"]
        if lines_in_entries != total_lines:
            raise ExportError(
                f"The export of {table} has {total_lines} lines, but its records cover {lines_in_entries}"
            )
        violations = {
            rule: count
            for rule, count in zip(violation_conditions, violation_counts)
            if count
        }
        subject = f"The export of {table}"
        if (
            violations.keys() & {MALFORMED, FIELD_COUNT}
            or quarantine_table_name(table) in store
        ):
            corrupt_df = entries_df.where(
                f"NOT is_well_formed OR size(fields) > {len(header)}"
            )
            quarantined_df = load.replace(
                quarantine_table_name(table),
                corrupt_df.select("file", "first_line", "line_count", "record"),
            )
            subject += describe_first_quarantined(quarantined_df, "file")
        report_violations(subject, violations, strict)
        load.note["violations"] = violations
    log.info("Staged %d rows of %s from %s", row_count, table, path)
    return ValidationResult(row_count, violations)


def describe_first_quarantined(quarantined: DataFrame, file: str) -> str:
    """Return a message suffix with the first quarantined entry's file and line, or an empty string if none."""
    first_row = (
        quarantined.select(file, "first_line").orderBy(file, "first_line").first()
    )
    return ", first damaged in {} at line {},".format(*first_row) if first_row else ""


def _header(table: str, files: CsvFiles) -> tuple[list[str], int]:
    """Return the header's column names, made unique, and the total line count across all files."""
    min_header, max_header, total_lines = files.lines.selectExpr(
        "min(opening_line)", "max(opening_line)", "sum(lines)"
    ).first()
    if min_header != max_header or not re.fullmatch(
        f"{FIELD}(?:,{FIELD})*", min_header or ""
    ):
        raise ExportError(
            f"The files of {table} don't all start with the same well-formed header line"
        )
    names = {LOADED_AT: LOADED_AT}
    for position, name in enumerate(next(csv.reader([min_header or ""])), start=1):
        while not name or name.lower() in names:
            name = f"{name or 'column'}_{position}"
        names[name.lower()] = name
    return list(names.values())[1:], total_lines


def _with_fields(entries_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``fields`` array (null for non-data entries) and one string column per field."""
    is_data = F.expr("is_well_formed AND first_line > 1 AND record != ''")
    split_df = entries_df.withColumn(
        "fields", F.when(is_data, split_fields(F.col("record")))
    )
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(columns)
    )
    return tokens_to_null(split_df.selectExpr("*", *field_exprs), columns)


def _infer_column_types(entries_df: DataFrame, fields: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column; all-null columns default to double."""
    sample_types = _common_types(entries_df.limit(PREVIEW_ENTRIES), fields)
    # A column inferred as string from the sample cannot change type. All other columns need a full scan.
    return sample_types | _common_types(
        entries_df, [field for field in fields if sample_types[field] != "string"]
    )


def _common_types(entries_df: DataFrame, fields: Sequence[str]) -> dict[str, str]:
    integer, decimal, boolean, other = 1, 2, 4, 8

    def aggregate_type_mask(text: Column) -> Column:
        return F.bit_or(
            F.when(text.isNull(), 0)
            .when(
                text.rlike(r"\A *+[+-]?[0-9]++ *+\z")
                & text.try_cast("bigint").isNotNull(),
                integer,
            )
            .when(parse_number(text).isNotNull(), decimal)
            .when(text.rlike(r"(?i)\A(?:true|false)\z"), boolean)
            .otherwise(other)
        )

    types_by_mask = {
        0: "double",
        integer: "bigint",
        decimal: "double",
        integer | decimal: "double",
        boolean: "boolean",
    }
    masks = (
        entries_df.agg(*(aggregate_type_mask(F.col(name)) for name in fields)).first()
        if fields
        else ()
    )
    return {
        name: types_by_mask.get(mask or 0, "string")
        for name, mask in zip(fields, masks)
    }


def _cast_sql(field: str, data_type: str) -> str:
    """Build a SQL expression that casts a string column to ``data_type``, returning null on failure."""
    double_sql = f"nanvl(try_cast({field} AS double), NULL)"
    # DataFrame libraries write 3 as 3.0 when an integer column has any missing values.
    integral_sql = f"if({double_sql} = rint({double_sql}) AND abs({double_sql}) < 9e15, try_cast({double_sql} AS {data_type}), NULL)"
    if data_type in ("int", "bigint"):
        return f"coalesce(try_cast({field} AS {data_type}), {integral_sql})"
    return double_sql if data_type == "double" else f"try_cast({field} AS {data_type})"
