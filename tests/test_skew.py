"""Tests that skew handling changes the partitioning of rows but never the result."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from pairlink.operators import ranking
from pairlink.operators.skew import (
    HotKeys,
    salted_grid_join,
    is_broadcastable,
    lookup,
    apply_with_collapsed_duplicates,
)
from tests.support import (
    assert_same_rows,
    colliding_keys,
    configured,
    max_partition_share,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, n, value_col):
    """Build n rows where half the keys are 0, a tenth are null and the rest are distinct."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(n, numPartitions=8).select(
        key.alias("key"), col("id").alias(value_col)
    )


def test_only_frequent_keys_are_hot(spark):
    assert len(HotKeys.find(make_skewed_df(spark, 1000, "a"), "key").slices) == 2
    assert not HotKeys.find(spark.range(1000), "id")


def test_value_hot_in_two_columns_uses_larger_salt_count(spark):
    df = spark.range(1000).selectExpr(
        "47L AS always", "greatest(id, 47) AS sometimes", "id"
    )
    hot_keys = HotKeys.find(df, *df.columns)
    assert list(hot_keys.slices.values()) == [50]
    assert hot_keys.found_in == {("always",), ("sometimes",)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_across_key_types(spark, how):
    df = make_skewed_df(spark, 1000, "a")
    lookup_df = spark.range(600).select((col("id") / 2).cast("int").alias("key"), "id")
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup(df, lookup_df, "key", how).collect(), expected)


@pytest.mark.parametrize(
    "columns", [["key", "a"], ["key"]], ids=["distinct_rows", "copies"]
)
def test_lookup_distributes_hot_key_across_partitions(spark, columns):
    df = make_skewed_df(spark, 4000, "a").select(columns)
    lookup_df = spark.range(4000).toDF("key")
    assert max_partition_share(df.join(lookup_df, "key")) > 0.55
    assert max_partition_share(lookup(df, lookup_df, "key")) < 0.3


def test_duplicates_are_collapsed_and_redistributed_from_single_partition(spark):
    df = (
        make_skewed_df(spark, 4010, "a")
        .select("key", (col("a") < 42).alias("early"))
        .coalesce(1)
    )
    lookup_df = spark.range(3000).toDF("key")
    hot_keys = HotKeys.find(df, "key")
    row_counts = []

    def count_and_lookup(collapsed_df):
        row_counts.append(collapsed_df.filter("key = 0").count())
        return lookup(collapsed_df, lookup_df, "key", hot=hot_keys)

    result = apply_with_collapsed_duplicates(df, ["key"], hot_keys, count_and_lookup)
    assert_same_rows(result.collect(), df.join(lookup_df, "key").collect())
    assert row_counts == [2 + 100] and max_partition_share(result) < 0.25


def test_lookup_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize(("n_left", "n_right"), [(200, 200), (2, 3000), (3000, 2)])
def test_salted_grid_join_matches_plain_join_and_avoids_skew(spark, n_left, n_right):
    left = make_skewed_df(spark, n_left, "a")
    right = make_skewed_df(spark, n_right, "b")
    joined = salted_grid_join(left, right, "key")
    assert_same_rows(joined.collect(), left.join(right, "key").collect())
    assert max_partition_share(joined) < 0.3


def test_thousands_of_hot_keys_are_distributed_across_partitions(spark):
    def replicate(keys, n_copies, index_col):
        return keys.withColumn(index_col, explode(sequence(lit(1), lit(n_copies))))

    keys = colliding_keys(spark, 3000, 0)
    assert max_partition_share(lookup(replicate(keys, 80, "a"), keys, "key")) < 0.4
    keys = colliding_keys(spark, 3000, 0, 0)
    assert (
        max_partition_share(
            salted_grid_join(replicate(keys, 12, "a"), replicate(keys, 12, "b"), "key")
        )
        < 0.4
    )


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    df = spark.range(5000 * 21).select((col("id") % 5000).alias("key"))
    with configured(spark, {"spark.sql.shuffle.partitions": "700"}):
        assert len(HotKeys.find(df, "key").slices) == 5000


def test_is_broadcastable_uses_decoded_size_not_file_size(spark, tmp_path):
    text_exprs = (
        "repeat('x', 5000) AS text",
        "array(map(1, repeat('x', 5000))) AS nested",
    )
    df = spark.range(2000).selectExpr("1L AS one", *text_exprs)
    df.coalesce(1).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert [is_broadcastable(stored.select(name)) for name in stored.columns] == [
            True,
            False,
            False,
        ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "15k"}):
        assert not is_broadcastable(stored.select("one"))


def test_running_totals_match_plain_window(spark):
    df = spark.range(5000).select(
        (col("id") % 9 == 0).alias("group"), col("id").alias("n")
    )
    window = Window.partitionBy("group")
    expected = df.select(
        "*", F.sum("n").over(window.orderBy(desc("n"))), F.sum("n").over(window)
    )
    totals = ranking.with_running_totals(df, ["group"], [desc("n")], ["n"])
    assert_same_rows(totals.collect(), expected.collect())
    assert max_partition_share(totals) < 0.5


@pytest.mark.parametrize("trim_limit", ["1000", "0"])
def test_top_per_group_matches_with_and_without_buckets(spark, trim_limit):
    df = spark.range(3000).withColumn("group", col("id") % 2)
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trim_limit}
    ):
        top_rows = ranking.top_per_group(df, ["group"], [desc("id")], 2).collect()
    assert sorted(top_rows) == [(2996, 0, 2), (2997, 1, 2), (2998, 0, 1), (2999, 1, 1)]
