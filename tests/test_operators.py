"""Test that operators return exact results and keep partitions balanced under key skew."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from martforge.operators import rules
from martforge.operators.dedup import first_per_key, last_per_key, top_n_per_group
from martforge.operators.lookup import lookup
from martforge.operators.ordering import exact_quantiles, add_row_numbers, rank_values
from martforge.operators.skew import HotKeys
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.settings import (
    largest_partition_share,
    get_physical_plan,
    sql_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(20_000).selectExpr("id AS key", "-id AS label").distinct()


def test_deduplication_preserves_entire_row(spark):
    df = spark.createDataFrame(
        [
            ("a", 2, "filled"),
            ("a", 1, None),
            ("a", None, "undated"),
            (None, 5, "x"),
            (None, 4, "y"),
        ],
        "key string, version int, value string",
    )
    assert_same_rows(
        first_per_key(df.dropna(subset="version"), ["key"], "version"),
        [("a", 1, None), (None, 4, "y")],
    )
    assert_same_rows(
        last_per_key(df, ["key"], "version"), [("a", 2, "filled"), (None, 5, "x")]
    )


def test_window_group_limit_is_applied_before_shuffle(skewed):
    for df in (
        first_per_key(skewed, ["key"], "id"),
        top_n_per_group(skewed, ["key"], ["id"], 10),
    ):
        _, pre_shuffle_plan = get_physical_plan(df).split("Exchange")
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_broadcasts_small_table(skewed, labels):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, labels, "key", spread_by=["id"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join_and_is_balanced(
    as_if_large, skewed, labels, how
):
    salted_df = lookup(skewed, labels, "key", how, spread_by=["id"])
    unsalted_df = skewed.join(labels, "key", how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df) < 0.25 < largest_partition_share(unsalted_df)
    )


def test_lookup_salts_over_a_thousand_hot_keys(as_if_large, spark):
    df = spark.range(132_000).selectExpr("id", "id % 1100 AS key")
    labels_df = spark.range(2_000).selectExpr("id AS key", "-id AS label")
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "1100"}):
        assert len(HotKeys(df).sizes(["key"])) == 1_100
        salted_df = lookup(df, labels_df, "key", spread_by=["id"]).where(
            "label IS NOT NULL"
        )
        partition_sizes = np.bincount(
            salted_df.select(F.spark_partition_id()).toArrow()[0]
        )
    # Without salting, about five keys of 120 rows each would hash to the same partition.
    assert sum(partition_sizes) == 132_000 and max(partition_sizes) < 3 * 120


def test_lookup_preserves_rows_with_hot_keys_from_wrong_table(
    as_if_large, spark, skewed, labels
):
    wrong_hot_keys = HotKeys(spark.range(1_000).selectExpr("id % 2 AS key"))
    salted_df = lookup(skewed, labels, "key", spread_by=["id"], hot=wrong_hot_keys)
    assert_same_rows(salted_df, skewed.join(labels, "key", "left"))


def test_cluster_repartitions_only_by_non_skewed_key(skewed):
    hot_keys = HotKeys(skewed)
    assert hot_keys.cluster(skewed, "key") is skewed
    assert "hashpartitioning(id" in get_physical_plan(hot_keys.cluster(skewed, "id"))


def test_row_numbers_are_consecutive_in_code_point_order_across_partitions(
    as_if_large, spark
):
    ids = [f"{i * 7919 % 5003:x}" for i in range(5_000)] + [
        "",
        "Z",
        "é",
        "\uffee",
        "😀",
    ]
    numbered_df = add_row_numbers(
        spark.createDataFrame(zip(ids), "id string"), ["id"], "key", start=10
    )
    assert_same_rows(numbered_df, enumerate(sorted(ids), start=10))
    assert largest_partition_share(numbered_df) < 0.25


@pytest.mark.parametrize("size", [0, 1, 3])
def test_row_numbering_handles_empty_range_partitions(as_if_large, spark, size):
    assert_same_rows(
        add_row_numbers(spark.range(size), ["id"], "key"),
        [(id + 1, id) for id in range(size)],
    )


def test_row_numbering_is_correct_after_task_retry(as_if_large, spark):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("made-up loss of an executor")

    flaky_df = spark.range(0, 3_000, 3, numPartitions=3).mapInArrow(
        fail_once, "id long"
    )
    assert_same_rows(
        add_row_numbers(flaky_df, ["id"], "key"), enumerate(range(0, 3_000, 3), start=1)
    )


@pytest.fixture
def grouped_values():
    """Return a group spanning most range partitions, one with many ties, and two tiny groups (one with a null key)."""
    rng = np.random.default_rng(0)
    return {
        "large": rng.normal(size=4_000),
        "tied": rng.geometric(0.7, 500) * 1.0,
        "single": [2.5],
        None: [1.0, 4.0],
    }


@pytest.fixture
def counts(spark, grouped_values):
    rows = [
        (name, float(value))
        for name, values in grouped_values.items()
        for value in values
    ]
    values = spark.createDataFrame(rows, "name string, value double")
    return values.groupBy("name", "value").agg(F.count("*").alias("rows"))


def test_ranks_match_count_of_smaller_values(as_if_large, counts, grouped_values):
    expected = [
        (name, float(value), int(count), int(np.less(values, value).sum()), len(values))
        for name, values in grouped_values.items()
        for value, count in zip(*np.unique(values, return_counts=True))
    ]
    assert_same_rows(rank_values(counts, ["name"]), expected)


def test_exact_quantiles_match_numpy(as_if_large, counts, grouped_values):
    probabilities = {"least": 0.0, "low": 0.05, "median": 0.5, "greatest": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in grouped_values.items()
    ]
    assert_same_rows(exact_quantiles(counts, ["name"], probabilities), expected)


def test_rules_count_violations(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, -1), (None, None), (None, 0)], "id int, size int"
    )
    checks = [*rules.filled("id"), rules.unique("id"), *rules.in_range("> 0", "size")]
    assert to_sorted_rows(rules.evaluate_rules(df, checks)) == [
        ("id", "null", 4, 2),
        ("id", "unique", 4, 2),
        ("size", "range", 4, 2),
    ]
    assert rules.validate("sizes", df, checks) == rules.ValidationResult(
        4, {"id:null": 2, "id:unique": 2, "size:range": 2}
    )
    with pytest.raises(
        rules.DataQualityError,
        match=r"sizes breaks id:null \(2\), id:unique \(2\), size:range \(2\)",
    ):
        rules.validate("sizes", df, checks, strict=True)


@pytest.mark.parametrize(
    ("keys", "misplaced"),
    [
        ([], 0),
        ([3, 1, 2], 0),
        ([0, 1, 2], 1),
        ([1, 2, 4], 1),
        ([1, 1, 4, 4], 2),
        ([1, None], 1),
        ([7, 8, 9], 3),
    ],
)
def test_numbered_rule_counts_gaps_and_duplicates(spark, keys, misplaced):
    df = spark.createDataFrame(zip(keys), "key int")
    checks = [rules.numbered("key")]
    assert rules.validate("keys", df, checks).violations == (
        {"key:numbered": misplaced} if misplaced else {}
    )
    assert rules.evaluate_rules(df, checks).first().violations == misplaced


def test_unique_rule_compares_full_keys_only_on_duplicate_hashes(spark):
    rule = rules.unique("a", "b")
    # Hashing skips nulls, so these two distinct keys collide.
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    assert df.selectExpr(rule.upper_bound).first()[0] == 1
    assert rules.validate("t", df, [rule]).violations == {}
    assert rules.validate("t", df.union(df), [rule]).violations == {"a,b:unique": 2}
    raising_rule = replace(rule, violations="max(raise_error('counted'))")
    assert rules.validate("t", df.fillna(0), [raising_rule]).violations == {}
