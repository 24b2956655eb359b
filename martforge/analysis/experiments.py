"""A/B testing: deterministic arm assignment and tests of means, proportions and categorical distributions.

Each test computes its statistic and p-value from a few aggregates per arm. Tests accept any
DataFrame with a boolean ``in_b`` column, so a real experiment's assignment can be used instead of
``assign_experiment_arms``. Differences are B minus A.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.distributions import (
    chi_square_upper_tail,
    normal_two_sided,
    student_two_sided,
)
from martforge.functions.numbers import safe_divide, variance

ARMS = ("a", "b")


def assign_experiment_arms(df: DataFrame, id_column: str) -> DataFrame:
    """Add an ``in_b`` flag, true when the first eight hex digits of the id's MD5 hash form an odd number."""
    return df.withColumn(
        "in_b",
        F.conv(F.substring(F.md5(id_column), 1, 8), 16, 10).cast("long") % 2 == 1,
    )


def compare_means(df: DataFrame, value_column: str) -> DataFrame:
    """Run Welch's t-test, which does not assume equal variances, and return a single row.

    The test result is null if either arm has fewer than two observations or both have zero variance.
    """
    moments = df.agg(
        *(
            agg_func(_value_for_arm(arm, value_column)).alias(f"{name}_{arm}")
            for name, agg_func in (("n", F.count), ("mean", F.avg), ("var", variance))
            for arm in ARMS
        )
    )
    var_of_mean = {
        arm: safe_divide(F.col(f"var_{arm}"), F.col(f"n_{arm}")) for arm in ARMS
    }
    var_of_diff = var_of_mean["a"] + var_of_mean["b"]
    dof_denominator = sum(
        safe_divide(var_of_mean[arm] ** 2, F.col(f"n_{arm}") - 1) for arm in ARMS
    )
    return moments.withColumns(
        {
            "t_stat": safe_divide(
                F.col("mean_b") - F.col("mean_a"), F.sqrt(var_of_diff)
            ),
            "degrees_of_freedom": safe_divide(var_of_diff**2, dof_denominator),
        }
    ).withColumn(
        "p_value", student_two_sided(F.col("t_stat"), F.col("degrees_of_freedom"))
    )


def compare_rates(df: DataFrame, flag_column: str) -> DataFrame:
    """Run a pooled two-proportion z-test on a boolean column and return a single row.

    The test result is null if either arm is empty or all observations have the same value.
    """
    n = {arm: F.count(_value_for_arm(arm, flag_column)) for arm in ARMS}
    successes = {arm: F.count_if(_value_for_arm(arm, flag_column)) for arm in ARMS}
    rate = {arm: safe_divide(successes[arm], n[arm]) for arm in ARMS}
    pooled_rate = safe_divide(successes["a"] + successes["b"], n["a"] + n["b"])
    var_of_diff = sum(
        safe_divide(pooled_rate * (1 - pooled_rate), n[arm]) for arm in ARMS
    )
    return df.agg(
        *(
            by_arm[arm].alias(f"{name}_{arm}")
            for name, by_arm in (("n", n), (flag_column, successes))
            for arm in ARMS
        ),
        *(rate[arm].alias(f"rate_{arm}") for arm in ARMS),
        safe_divide(rate["b"] - rate["a"], F.sqrt(var_of_diff)).alias("z_stat"),
    ).withColumn("p_value", normal_two_sided(F.col("z_stat")))


def compare_distributions(df: DataFrame, category: str, unit_name: str) -> DataFrame:
    """Run Pearson's chi-square test of independence between arm and category.

    Returns one row per category, with the test result repeated on each. The result is null if
    either arm is empty or there is only one category.
    """
    observed = {arm: F.col(f"{unit_name}_{arm}") for arm in ARMS}
    crosstab = df.groupBy(category).agg(
        *(
            F.count(_value_for_arm(arm, category)).alias(f"{unit_name}_{arm}")
            for arm in ARMS
        )
    )

    global_window = Window.partitionBy()
    row_total = observed["a"] + observed["b"]
    arm_share = {
        arm: F.sum(observed[arm]).over(global_window)
        / F.sum(row_total).over(global_window)
        for arm in ARMS
    }
    expected = {arm: row_total * arm_share[arm] for arm in ARMS}
    return (
        crosstab.withColumn(
            "term",
            sum(
                safe_divide((observed[arm] - expected[arm]) ** 2, expected[arm])
                for arm in ARMS
            ),
        )
        .withColumn(
            "degrees_of_freedom", (F.count("*").over(global_window) - 1).cast("int")
        )
        .withColumn(
            "chi_square",
            F.when(F.col("degrees_of_freedom") > 0, F.sum("term").over(global_window)),
        )
        .select(
            *crosstab.columns,
            "chi_square",
            "degrees_of_freedom",
            chi_square_upper_tail(
                F.col("chi_square"), F.col("degrees_of_freedom")
            ).alias("p_value"),
        )
    )


def _value_for_arm(arm: str, column: str) -> Column:
    return F.when(F.col("in_b") == (arm == "b"), F.col(column))
