"""Test that skew-aware operators match their standard equivalents and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurelab.operators.encoding import ordinal_encode
from featurelab.operators.groups import Grouping, add_group_features
from featurelab.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    fits_broadcast,
    join_null_safe,
    prune_lookups,
)
from featurelab.operators.ordered import (
    SumSpec,
    add_as_of_count,
    running_totals,
    totals_before,
)
from featurelab.operators.skew import find_hot_keys
from featurelab.operators.summaries import AggregationSpec, salted_aggregate, sum_of
from featurelab.sources.workspace import stage
from tests.support import assert_same_rows, make_df, physical_plan, tuples

N_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: 50% of rows have key 0, 20% have a null key, and 2/3 share a timestamp."""
    df = spark.range(N_ROWS, numPartitions=24).selectExpr(
        "id",
        "CASE WHEN id % 10 < 5 THEN 0 WHEN id % 10 >= 7 THEN id % 977 + 1 END AS key",
        "nullif(id % 7, 0) AS part",
        "timestamp_seconds(if(id % 3 > 0, 5000, id * 7919 % 10007)) AS at",
        "id % 13 AS amount",
    )
    return stage(df)


@pytest.fixture(autouse=True)
def keep_shuffles(set_conf):
    """Disable partition coalescing and auto-broadcast, which the small test tables would trigger."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "16")


def assert_equal_and_balanced(actual, expected):
    result = actual.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(result.select(expected.columns), expected)
    max_partition_rows = max(result["task"].value_counts().field("counts").to_pylist())
    assert max_partition_rows < 0.25 * N_ROWS


def test_finds_hot_keys_including_null(skewed):
    hot_keys, hot_ids = find_hot_keys(skewed, ["key"], ["id"])
    assert tuples(skewed.filter(hot_keys.is_hot()).select("key").distinct()) == [
        (None,),
        (0,),
    ]
    assert not hot_ids


def test_group_features_match_unbounded_windows(skewed):
    coarse = Grouping(["key"], {"total": F.sum("amount"), "n_parts": F.count("part")})
    fine = Grouping(["key", "part"], {"mean": F.avg("amount")})
    expected = skewed.withColumns(
        {
            name: aggregate.over(Window.partitionBy(keys))
            for keys, aggregates in (coarse, fine)
            for name, aggregate in aggregates.items()
        }
    )
    assert_equal_and_balanced(add_group_features(skewed, coarse, fine), expected)


def test_group_features_reuse_staged_hot_rows(skewed):
    staged_df, hot_keys = find_hot_keys(skewed, ["key"])[0].stage_apart(skewed)
    features_df = add_group_features(
        staged_df, Grouping(["key"], {"total": F.sum("amount")}), hot=hot_keys
    )
    assert (
        physical_plan(features_df).count(
            f"PartitionFilters: [isnotnull({hot_keys.flag}"
        )
        == 2
    )
    expected = skewed.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key"))
    )
    assert_same_rows(features_df.drop(hot_keys.flag), expected)


@pytest.mark.parametrize("step", [2500, 10])
def test_as_of_count_handles_few_and_many_timestamps(spark, skewed, step):
    timestamps_df = spark.range(step, 10_001, step).select(F.timestamp_seconds("id"))
    expected = skewed.withColumn("n", F.expr(f"unix_seconds(at) div {step}"))
    assert_same_rows(
        add_as_of_count(skewed, "at", timestamps_df.toDF("since"), "n"), expected
    )


def test_groupings_must_include_first_grouping_keys(skewed):
    with pytest.raises(ValueError, match="must include"):
        add_group_features(skewed, Grouping(["key"], {}), Grouping(["part"], {}))


def test_large_lookup_uses_salted_join(spark, skewed):
    lookup_df = make_df(
        spark, "key bigint, name string", [(None, "none"), (0, "zero"), (5, "five")]
    )
    joined_df = join_lookups(skewed, Lookup(lookup_df, ["key"], is_small=False))
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_equal_and_balanced(joined_df, join_null_safe(skewed, lookup_df, ["key"]))


def test_salted_join_balances_unmatched_hot_keys(spark, skewed):
    lookup_df = make_df(spark, "key bigint, name string", [(5, "five")])
    joined_df = join_lookups(skewed, Lookup(lookup_df, ["key"], is_small=False))
    assert_equal_and_balanced(joined_df, join_null_safe(skewed, lookup_df, ["key"]))


def test_large_lookup_is_pruned_to_small_batch_keys(spark, skewed):
    lookup = Lookup(skewed.groupBy("key").count(), ["key"], is_small=False)
    batch = make_df(spark, "key bigint", [(0,), (0,), (None,), (-1,)])
    [pruned] = prune_lookups([lookup], batch)
    assert pruned.table.count() == 2
    assert_same_rows(join_lookups(batch, pruned), join_lookups(batch, lookup))


def test_string_length_counts_towards_broadcast_limit(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, "1000")
    assert fits_broadcast(make_df(spark, "text string", [("x",), (None,)]))
    assert not fits_broadcast(make_df(spark, "text string", [("x" * 1000,), (None,)]))
    assert not fits_broadcast(spark.range(100))


def test_running_totals_match_ordered_window(skewed):
    sort_key = F.col("id").cast("string")
    window = Window.partitionBy("key")
    total = F.sum("amount")
    expected = skewed.withColumns(
        {"sum": total.over(window.orderBy(sort_key)), "sum_total": total.over(window)}
    )
    totals = running_totals(
        skewed, sort_key, SumSpec(["key"], {"sum": F.col("amount")})
    )
    assert_equal_and_balanced(totals, expected)


def test_totals_before_balances_skewed_timestamps(skewed):
    window = Window.partitionBy("key").orderBy(F.unix_micros("at"))
    prior_total = F.sum("amount").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = totals_before(skewed, "at", SumSpec(["key"], {"before": F.col("amount")}))
    assert_equal_and_balanced(
        totals, skewed.withColumn("before", F.zeroifnull(prior_total))
    )


def test_salted_aggregate_matches_group_by_with_single_scan(skewed):
    spec = AggregationSpec(["key"], {"total": sum_of("amount")})
    distinct_cols = {"instants": "at", "parts": "part"}
    counts = [
        F.count_distinct(column).alias(name) for name, column in distinct_cols.items()
    ]
    salted = salted_aggregate(skewed, spec, distinct_cols)
    assert [physical_plan(salted).count(node) for node in ("FileScan", "Exchange")] == [
        1,
        2,
    ]
    assert_same_rows(
        salted, skewed.groupBy("key").agg(F.sum("amount").alias("total"), *counts)
    )


def test_ordinal_encode_orders_by_value_not_frequency(spark):
    values = [("pc", 10), ("pc", 9), ("mobile", -1), (None, None)]
    encoded = ordinal_encode(
        make_df(spark, "device string, id bigint", values), ["device", "id"]
    )
    expected = [
        (None, None, 0, 0),
        ("mobile", -1, 1, 1),
        ("pc", 9, 2, 2),
        ("pc", 10, 2, 3),
    ]
    assert tuples(encoded) == expected


def test_unused_columns_are_pruned_between_salted_joins(spark, skewed):
    names = make_df(
        spark, "key bigint, name string", [(None, "none"), (0, "zero"), (5, "five")]
    )
    sizes = make_df(spark, "part bigint, size int", [(None, 0), (3, 30)])
    output_cols = ("id", "name", "size")
    lookups = Lookup(names, ["key"], is_small=False), Lookup(
        sizes, ["part"], is_small=False
    )
    joined_df = join_lookups(skewed, *lookups).select(*output_cols)
    after_first_shuffle, shuffle, _ = physical_plan(joined_df).partition(
        "partitioning(coalesce(key"
    )
    assert shuffle and "amount" not in after_first_shuffle
    expected = join_null_safe(join_null_safe(skewed, names, ["key"]), sizes, ["part"])
    assert_equal_and_balanced(joined_df, expected.select(*output_cols))
