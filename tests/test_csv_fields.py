"""Tests that the field splitting and type inference fast paths match the slow paths. All records are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from martforge.plans.audit import compute_column_stats
from martforge.sources import csv_entries, csv_exports
from tests.support.compare import assert_same_rows


def split(spark, rows):
    records = [
        (",".join('"' + value.replace('"', '""') + '"' for value in row),)
        for row in rows
    ]
    df = spark.createDataFrame(records, "record string").select(
        csv_entries.split_fields(F.col("record"))
    )
    return [tuple(fields) for (fields,) in df.collect()]


def test_quoted_fields_preserve_embedded_delimiters(spark):
    values = ["", "é", ",", '"', '","', "\n", "\r", " "]
    rows = [
        row for num_fields in (1, 2, 3) for row in product(values, repeat=num_fields)
    ]
    assert split(spark, rows) == rows


def test_simple_quoted_fields_are_split_without_field_regex(spark, monkeypatch):
    monkeypatch.setattr(csv_entries, "FIELD", "(?!)")
    assert split(spark, [("1", "", "a, b")]) == [("1", "", "a, b")]


def test_type_inference_uses_values_beyond_preview(store, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exports, "PREVIEW_ENTRIES", 3)
    path = tmp_path / "late.csv"
    path.write_text("a,b,c,d,e,f\n" + "1,1,true,,x,true\n" * 9 + "1.5,x,1,7,1,FALSE\n")
    csv_exports.stage_csv("late", str(path), store)
    types = [data_type for _, data_type in store.read("late").dtypes[:6]]
    assert types == ["double", "string", "string", "bigint", "string", "boolean"]


def test_column_stats_distinguish_large_integers_but_not_signed_zeros(spark):
    df = spark.createDataFrame(
        [(2**60, 0.0), (2**60 + 1, -0.0), (None, None)], "whole bigint, part double"
    )
    stats = compute_column_stats({"t": df}).select(
        "column_name", "null_count", "distinct_count", "max_number"
    )
    assert_same_rows(stats, [("whole", 1, 2, 2.0**60), ("part", 1, 1, 0.0)])
