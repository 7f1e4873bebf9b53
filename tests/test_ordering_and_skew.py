"""Tests that skew-aware operators return the same results as their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayrank.operators import skew
from stayrank.operators.ordering import (
    Fold,
    repartition_deterministically,
    top_k,
    with_dense_ids,
    with_preceding_aggregates,
)
from stayrank.operators.skew import HotKeys, repeat_rows, fits_broadcast, lookup_join
from stayrank.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame where 50% of rows have key 0, 10% have a null key, and most values are null."""
    return spark.range(num_rows, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 701 END AS key",
        "IF(id % 97 < 3, id % 13, NULL) AS value",
    )


def get_largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
@pytest.mark.parametrize(
    "keys", [["key"], ["key", "value"], []], ids=["grouped", "two keys", "global"]
)
def test_preceding_aggregates_match_window_functions(request, session, keys):
    df = make_skewed_df(request.getfixturevalue(session))
    result_df = with_preceding_aggregates(
        df,
        keys,
        [F.desc("id")],
        count=Fold.count(),
        total=Fold.sum("value"),
        highest=Fold.max("value"),
        opening=Fold.first("value"),
        closing=Fold.last("value"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
        F.first("value", ignorenulls=True).over(preceding_window),
        F.last("value", ignorenulls=True).over(preceding_window),
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_preceding_aggregates_split_hot_key_across_partitions(cluster_like):
    df = with_preceding_aggregates(
        make_skewed_df(cluster_like), ["key"], ["id"], count=Fold.count()
    )
    assert get_largest_partition_share(df.filter("key = 0")) < 0.35
    assert get_largest_partition_share(df) < 0.18


def test_preceding_aggregates_shuffle_once_without_skew(cluster_like):
    df = with_preceding_aggregates(
        make_skewed_df(cluster_like).filter("key > 0"),
        ["key"],
        ["id"],
        count=Fold.count(),
    )
    assert get_executed_plan(df).count("Exchange") == 1


def test_dense_ids_follow_sort_order_without_gaps(cluster_like):
    rows = with_dense_ids(
        make_skewed_df(cluster_like), ["key", "id"], "number", start=5
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row.key is not None, row.key, row.id))
    assert [row.number for row in sorted_rows] == list(range(5, 3005))


def test_top_k_limits_groups_before_shuffle(spark):
    plan = get_executed_plan(top_k(make_skewed_df(spark), ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(cluster_like, how):
    df = make_skewed_df(cluster_like)
    lookup_df = cluster_like.range(600).selectExpr(
        "int(id % 300) AS key", "id AS found"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_salted_lookup_splits_hot_key_across_partitions(cluster_like):
    df = make_skewed_df(cluster_like)
    lookup_df = cluster_like.range(701).toDF("key")
    assert get_largest_partition_share(df.join(lookup_df, "key")) > 0.5
    assert get_largest_partition_share(lookup_join(df, lookup_df, ["key"])) < 0.3


def test_only_hot_keys_confirmed_by_count_are_salted(cluster_like):
    assert sorted(HotKeys(make_skewed_df(cluster_like), ["key"]).salts.values()) == [
        4,
        17,
    ]
    assert HotKeys(cluster_like.range(3000), ["id"]).salts == {}


def test_salted_lookup_evaluates_input_once_and_distributes_duplicates(cluster_like):
    udf_calls = cluster_like.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda _: udf_calls.add(1) or 0, "bigint")
    duplicates_df = cluster_like.range(3000).select(counting_udf("id").alias("id"))
    assert (
        get_largest_partition_share(
            lookup_join(duplicates_df, cluster_like.range(9), ["id"])
        )
        < 0.3
    )
    assert udf_calls.value == 3000


def test_table_over_threshold_when_uncompressed_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert not fits_broadcast(
        materialize(session.range(10**6).selectExpr("id % 2 AS key"), "repetitive")
    )


def test_lookup_broadcasts_only_small_tables(spark):
    df = make_skewed_df(spark)
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(df, spark.range(10).toDF("key"), ["key"])
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(df, spark.range(10**9).toDF("key"), ["key"])
    )


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_repeat_rows_splits_large_expansion_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_EXPANSION", 10)
    repeat_counts_df = spark.sql(
        "FROM VALUES (1, 0), (2, 1), (3, 10), (4, 1005), (5, NULL) AS t(key, times)"
    )
    expanded_df = repeat_rows(repeat_counts_df, "times", "number", ["key"])
    expected = [
        (key, times, number)
        for key, times in ((2, 1), (3, 10), (4, 1005))
        for number in range(times)
    ]
    assert_same_rows(expanded_df.collect(), expected)
    assert get_largest_partition_share(expanded_df) < 0.3


def test_deterministic_repartition_prefers_fewer_larger_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "600")
    dfs = [
        repartition_deterministically(session.range(1000), ["id"], tasks)
        for tasks in (0, 5.5, 240, 1440, 14_400)
    ]
    assert [df.rdd.getNumPartitions() for df in dfs] == [1, 6, 24, 24, 144]
    assert dfs[-1].count() == 1000
