"""Test that estimates stay within their error bounds and the full report matches the individual reports."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from martforge.mart import Mart
from martforge.profiling import numeric, queries, sketches
from martforge.profiling.columns import ColumnSet
from martforge.profiling.pages import write_html_pages
from martforge.profiling.report import build_full_report
from martforge.sources.schemas import EXPORTS, business_columns
from martforge.sql_definitions import sql_for_name
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.settings import get_physical_plan


def read_non_null_values(data_dir: str, table: str, column: str) -> list:
    values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        0
    ].to_pylist()
    return [
        value
        for value in values
        if value is not None and not (isinstance(value, float) and math.isnan(value))
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, any_folder):
    estimates = to_sorted_rows(queries.profile_distinct_approx(spark, any_folder))
    assert len(estimates) == sum(
        len(business_columns(schema.names)) for schema in EXPORTS.values()
    )
    for table, column, value_count, estimate in estimates:
        values = read_non_null_values(any_folder, table, column)
        assert value_count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, any_folder):
    estimates = to_sorted_rows(queries.profile_quantiles_approx(spark, any_folder))
    assert len(estimates) == 16 * 5
    for table, column, percentile, value_count, estimate in estimates:
        values = np.array(
            [
                value
                for value in read_non_null_values(any_folder, table, column)
                if math.isfinite(value)
            ]
        )
        assert value_count == len(values)
        if value_count == 0:
            assert estimate is None
        else:
            assert estimate in values
            assert (values < estimate).sum() <= (
                percentile / 100 + 0.001
            ) * value_count + 1
            assert (values <= estimate).sum() >= (
                percentile / 100 - 0.001
            ) * value_count - 1


def test_all_heavy_hitters_are_found_with_counts_within_error_bound(spark, any_folder):
    estimates = to_sorted_rows(queries.profile_frequent_approx(spark, any_folder))
    for table, columns in queries.JOIN_KEY_COLUMNS.items():
        for column in columns:
            counts = Counter(read_non_null_values(any_folder, f"raw_{table}", column))
            heavy_hitters, total = {
                row[2]: row[3:] for row in estimates if row[1] == column
            }, counts.total()
            assert {
                value for value, count in counts.items() if count > 0.004 * total
            } <= heavy_hitters.keys()
            for value, (estimate, value_count) in heavy_hitters.items():
                assert counts[value] >= 0.002 * total and value_count == total
                assert abs(estimate - counts[value]) <= 0.001 * total + 1


def test_sketches_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    ids_df = spark.range(400_000).selectExpr(
        "if(id < 1700, 'early', if(id % 3 = 0, 'hot', string(id))) AS id"
    )
    columns = ColumnSet.of({"ids": ids_df})
    hot_count = len(range(1_701, 400_000, 3))
    heavy_hitters = {
        value: estimate
        for _, _, value, estimate, _ in to_sorted_rows(
            sketches.find_heavy_hitters(columns)
        )
    }
    assert heavy_hitters == pytest.approx({"early": 1_700, "hot": hot_count}, abs=400)
    distinct_count = sketches.estimate_distinct_counts(columns).first().approx_distinct
    assert distinct_count == pytest.approx(400_002 - 1_700 - hot_count, rel=0.05)


def test_moments_from_stored_counts_match_sql_without_file_scan(spark, any_folder):
    moments_df = numeric.moments(
        ColumnSet.staged(Mart(spark, any_folder).staged).numbers().with_stored_counts()
    )
    assert "FileScan" not in get_physical_plan(moments_df)
    assert_same_table(moments_df, run_sql(any_folder, sql_for_name("profile_numeric")))


def test_full_report_has_all_sections_and_matches_individual_reports(spark, awkward):
    report_df = queries.profile_full_report(spark, awkward)
    assert report_df.select("section").distinct().count() == 22
    assert (
        report_df.count()
        == report_df.select("table_name", "section", "subject", "item", "metric")
        .distinct()
        .count()
    )
    for section, query_name, metric in [
        ("overview", "profile_overview", "duplicate_pct"),
        ("columns", "profile_staging", "distinct_pct"),
        ("moments", "profile_numeric", "kurtosis"),
        ("quantiles", "profile_quantiles", "mad"),
        ("top_values", "profile_top_values", "share_pct"),
        ("correlation", "profile_correlation", "spearman"),
        ("missing_correlation", "profile_missing_correlation", "correlation"),
        ("alerts", "profile_alerts", "measure"),
        ("histogram", "profile_histogram", "value_count"),
        ("text_length", "profile_text_length", "median_length"),
        ("text_types", "profile_text_types", "time_count"),
        ("interactions", "profile_interactions", "row_count"),
        ("missing_patterns", "profile_missing_patterns", "share_pct"),
    ]:
        metric_df = report_df.where(
            f"section = '{section}' AND metric = '{metric}'"
        ).select("table_name", "number")
        sql = f"SELECT table_name, {metric}::DOUBLE FROM ({sql_for_name(query_name)})"
        assert_same_rows(metric_df, run_sql(awkward, sql))
    association_df = report_df.where(
        "section = 'association' AND metric = 'cramers_v' AND table_name != 'raw_categories'"
    )
    expected = run_sql(awkward, sql_for_name("profile_cramers_v")).select(
        ["table_name", "cramers_v"]
    )
    assert_same_rows(association_df.select("table_name", "number"), expected)


def test_full_report_computes_associations_for_high_cardinality_columns(spark):
    places_df = spark.range(3_000).selectExpr(
        "'city ' || id AS city", "'state ' || id % 1500 AS state", "id AS zip"
    )
    report_df = build_full_report(ColumnSet.of({"places": places_df})).where(
        "metric IN ('cramers_v', 'entropy_bits')"
    )
    assert_same_rows(
        report_df.select("section", "subject", "number"),
        [
            ("association", "city,state", 1.0),
            ("mixed_association", "city,zip", 1.0),
            # Each state has two rows, which fall into two of the ten bins.
            ("mixed_association", "state,zip", math.sqrt((10 / 2 - 1) / 9)),
            ("imbalance", "city", math.log2(3_000)),
            ("imbalance", "state", math.log2(1_500)),
        ],
    )


def test_full_report_shows_zero_row_counts_for_empty_tables(spark, empty):
    row_counts_df = queries.profile_full_report(spark, empty).where(
        "section = 'overview' AND metric = 'row_count'"
    )
    assert_same_rows(
        row_counts_df.select("table_name", "number"),
        [(f"raw_{table}", 0.0) for table in EXPORTS],
    )


def test_profiles_arbitrary_table_and_escapes_html(spark, tmp_path):
    # The markup is synthetic test data.
    notes_df = spark.createDataFrame(
        [("<script>",), ("<script>",), (None,)], ["the buyer's note."]
    )
    (page_path,) = write_html_pages(
        build_full_report(ColumnSet.of({"notes": notes_df})), str(tmp_path / "pages")
    )
    html = (tmp_path / page_path).read_text(encoding="utf-8")
    assert (
        "&lt;script&gt;" in html
        and "<script>" not in html
        and "the_buyer_s_note_" in html
    )
