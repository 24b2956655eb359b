"""Tests for RFM customer segmentation and A/B test analysis."""

import hashlib
import math
from datetime import date

import numpy as np
import pytest

from martforge.analysis import experiments, queries, rfm
from martforge.sql_definitions import sql_for_name
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)


def integrate_density(density, start: float, end: float) -> float:
    points = np.linspace(start, end, 2_000_001)
    return float(np.trapezoid(density(points), points))


def student_p_value(result: dict) -> float:
    t = abs(result["t_stat"])
    dof = result["degrees_of_freedom"]
    norm_const = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 1 - integrate_density(
        lambda x: norm_const * (1 + x * x / dof) ** (-(dof + 1) / 2), -t, t
    )


def normal_p_value(result: dict) -> float:
    return math.erfc(abs(result["z_stat"]) / math.sqrt(2))


def chi_square_p_value(result: dict) -> float:
    chi2 = result["chi_square"]
    shape = result["degrees_of_freedom"] / 2
    return integrate_density(
        lambda x: x ** (shape - 1) * np.exp(-x / 2) / 2**shape / math.gamma(shape),
        chi2,
        chi2 + 200,
    )


@pytest.mark.parametrize(
    ("experiment", "definition", "statistic", "p_value"),
    [
        (
            queries.ab_customer_value_test,
            "customer_value_statistic",
            "t_stat",
            student_p_value,
        ),
        (queries.ab_on_time_test, "on_time_statistic", "z_stat", normal_p_value),
        (
            queries.ab_payment_type_test,
            "payment_type_statistic",
            "chi_square",
            chi_square_p_value,
        ),
    ],
)
def test_statistics_match_sql_and_p_values_match_reference(
    spark, any_folder, experiment, definition, statistic, p_value
):
    results = experiment(spark, any_folder).toArrow()
    assert_same_table(
        results.drop_columns("p_value"), run_sql(any_folder, sql_for_name(definition))
    )
    for result in results.to_pylist():
        assert result["p_value"] == (
            None
            if result[statistic] is None
            else pytest.approx(p_value(result), abs=1e-7)
        )


def test_arm_assignment_depends_only_on_id(spark):
    ids = ["", "a", "b", "é", "😀", "007"]
    arms = experiments.assign_experiment_arms(
        spark.createDataFrame(zip(ids), "id string"), "id"
    )
    assert_same_rows(
        arms,
        [
            (id, int(hashlib.md5(id.encode()).hexdigest()[:8], 16) % 2 == 1)
            for id in ids
        ],
    )


def test_detects_significant_difference_in_means(spark):
    units = spark.range(2_000).selectExpr(
        "id % 2 = 1 AS in_b", "id % 101 + 10 * (id % 2) AS value"
    )
    result = experiments.compare_means(units, "value").first()
    assert result.t_stat > 0 and result.p_value < 1e-9


@pytest.mark.parametrize(
    "units", [[(False, 1), (False, 0)], [(False, 1), (False, 1), (True, 1), (True, 1)]]
)
def test_p_value_is_null_for_single_arm_or_zero_variance(spark, units):
    df = spark.createDataFrame(units, "in_b boolean, value int").selectExpr(
        "*", "value = 1 AS success"
    )
    for result in (
        experiments.compare_means(df, "value"),
        experiments.compare_rates(df, "success"),
        experiments.compare_distributions(df, "value", "units"),
    ):
        assert set(to_sorted_rows(result.select("p_value"))) == {(None,)}


def test_floating_point_error_is_not_reported_as_variance(spark):
    arms = [
        spark.range(0, 173, 1, 7).selectExpr(f"{in_b} AS in_b", "13.37D AS value")
        for in_b in (False, True)
    ]
    result = experiments.compare_means(arms[0].union(arms[1]), "value").first()
    assert (result.var_a, result.var_b, result.p_value) == (0, 0, None)


def test_rfm_covers_champions_to_lost_and_reference_date_includes_anonymous_sales(
    spark,
):
    sales = [
        (f"u{n}", f"o{n}-{order}", date(2023, 1, n), 10.0)
        for n in range(1, 6)
        for order in range(n)
    ]
    sales.append((None, "anonymous", date(2023, 1, 10), 10.0))
    schema = "customer_unique_id string, order_id string, full_date date, total_item_value double"
    assert_same_rows(
        rfm.segment_customers(spark.createDataFrame(sales, schema)),
        [
            ("u1", 10, 1, 10.0, 1, 1, 1, "Lost Customers"),
            ("u2", 9, 2, 20.0, 2, 2, 2, "At Risk Customers"),
            ("u3", 8, 3, 30.0, 3, 3, 3, "Potential Customers"),
            ("u4", 7, 4, 40.0, 4, 4, 4, "Loyal Customers"),
            ("u5", 6, 5, 50.0, 5, 5, 5, "Champions"),
        ],
    )
