"""Tests that skew handling distributes hot keys across tasks and matches standard joins and windows."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components, build_edges_by_shared_value
from ledgerlens.schemas import SOURCE_ROW
from ledgerlens.skew.hot_keys import HOT_KEY_ROWS_CONF, find_hot_keys
from ledgerlens.skew.joins import salted_join, with_keys_in, with_keys_not_in
from ledgerlens.skew.sizes import broadcast_if_small
from ledgerlens.skew.windows import (
    SlicedWindow,
    next_row,
    partition_aggregate,
    previous_row,
    running_sum,
)
from tests.support import assert_rows, create_df, get_physical_plan


@pytest.fixture(autouse=True)
def separate_tasks(configure):
    configure(HOT_KEY_ROWS_CONF, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return skewed data: 50% key 0, 25% null keys, and a few rows for each remaining key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 4 == 1, F.col("id") % 997 + 1
    )
    value = F.when(F.col("id") % 11 > 0, F.hash("id") % 100)
    return spark.range(20_000).select("id", key.alias("key"), value.alias("value"))


def get_max_partition_fraction(df) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_find_hot_keys_estimates_row_counts(skewed):
    assert find_hot_keys(skewed, "key") == pytest.approx(
        {0: 10_000, None: 5_000}, rel=0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_and_reduces_skew(spark, skewed, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("label")
    )
    joined_df = salted_join(skewed, lookup_df, "key", how)
    assert_rows(joined_df, *skewed.join(lookup_df, "key", how).collect())
    assert (
        get_max_partition_fraction(joined_df)
        < 0.3
        < get_max_partition_fraction(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_lookup_side_skew(spark, skewed, how):
    df = create_df(spark, "key long", (None,), (-1,), *[(key,) for key in range(600)])
    joined_df = salted_join(df, skewed, "key", how, hot_in="lookup")
    assert_rows(joined_df, *df.join(skewed, "key", how).collect())
    assert (
        get_max_partition_fraction(joined_df)
        < 0.3
        < get_max_partition_fraction(df.join(skewed, "key", how))
    )


def test_salted_join_handles_one_sided_two_sided_and_unmatched_hot_keys(
    spark, configure
):
    configure(HOT_KEY_ROWS_CONF, 5)
    row_counts = {
        1: (20, 1),
        2: (1, 20),
        3: (10, 30),
        4: (30, 10),
        5: (9, 0),
        6: (0, 9),
        None: (8, 12),
    }
    df, lookup_df = (
        create_df(
            spark,
            "key long",
            *[(key,) for key in row_counts for _ in range(row_counts[key][side])],
        )
        for side in (0, 1)
    )
    lookup_df = lookup_df.withColumn("found", F.lit(True))
    joined_df = salted_join(df, lookup_df, "key", "left", hot_in="either")
    assert_rows(joined_df, *df.join(lookup_df, "key", "left").collect())


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 20_000, 1, 32).select(
        F.lit(1).cast("long").alias("key")
    )
    joined_df = salted_join(
        duplicates_df, spark.range(5).withColumnRenamed("id", "key"), "key"
    )
    assert joined_df.count() == 20_000 and get_max_partition_fraction(joined_df) < 0.4


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("keys", [[0, 0, 5, None], [300, 400], []])
def test_key_filters_match_semi_and_anti_joins(spark, skewed, keys):
    keys_df = create_df(spark, "key long", *[(key,) for key in keys])
    for filter_fn, how in (
        (with_keys_in, "left_semi"),
        (with_keys_not_in, "left_anti"),
    ):
        expected_df = skewed.join(keys_df, "key", how).select(*skewed.columns)
        assert_rows(filter_fn(skewed, keys_df, "key"), *expected_df.collect())


def test_broadcast_depends_on_measured_size(spark, skewed):
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit("x" * 100).alias("text")
    )
    assert "Broadcast" in get_physical_plan(
        skewed.join(broadcast_if_small(lookup_df, 20_000), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skewed.join(broadcast_if_small(lookup_df, 10_000), "key")
    )


def test_sliced_window_matches_standard_window_and_reduces_skew(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.where("key IS NOT NULL").select(
        "id",
        F.sum("value").over(window),
        F.max("value").over(Window.partitionBy("key")),
        F.lag(F.struct("value")).over(window),
        F.lead(F.struct("value")).over(window),
    )
    sliced_df = (
        SlicedWindow.over(skewed, "key", ["id"])
        .with_columns(
            total=running_sum(F.col("value")),
            top=partition_aggregate(F.max, F.col("value")),
        )
        .with_columns(before=previous_row("value"), after=next_row("value"))
        .select("id", "total", "top", "before", "after")
    )
    assert_rows(sliced_df, *expected_df.collect())
    assert (
        get_max_partition_fraction(sliced_df)
        < 0.3
        < get_max_partition_fraction(expected_df)
    )


def test_duplicate_rows_are_sliced_by_source_order(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "1 AS key", "5 AS value", f"id AS {SOURCE_ROW}"
    )
    window = SlicedWindow.over(duplicates_df, "key", ["value"])
    totals_df = window.with_columns(total=running_sum(F.col("value"))).select("total")
    assert_rows(totals_df, *[(5 * count,) for count in range(1, 20_001)])
    assert get_max_partition_fraction(totals_df) < 0.4


def test_select_distinct_deduplicates_across_slices(skewed):
    distinct_df = SlicedWindow.over(skewed, "key", ["id"]).select_distinct("value")
    assert_rows(
        distinct_df,
        *skewed.select("key", "value").dropna(subset="key").distinct().collect(),
    )


def test_shared_value_builds_star_graph_instead_of_all_pairs(spark):
    df = spark.range(1000).withColumn("email", F.when(F.col("id") >= 10, "same"))
    edges_df = build_edges_by_shared_value(df, "id", "email")
    assert_rows(edges_df, *[(node, 10) for node in range(11, 1000)])


def test_connected_components_of_chain_star_and_cycle(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    chain = [(node, node + 1) for node in range(1500)]
    star = [(node, 2000) for node in range(2001, 3000)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    components_df = connected_components(
        create_df(spark, "node long, other long", *chain, *star, *cycle)
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(
        stats_df.drop("component"), (0, 1500, 1501), (2000, 2999, 1000), (-3, -1, 3)
    )


def test_connected_components_of_random_graph_match_disjoint_set_union(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rng = Random(0)
    edges = [(rng.randrange(800), rng.randrange(800)) for _ in range(450)]
    node_sets = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = node_sets[src] | node_sets[dst]
        node_sets.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_df(spark, "node long, other long", *edges)
    )
    min_node = F.min("node").over(Window.partitionBy("component"))
    assert_rows(
        components_df.select("node", min_node),
        *[(n, min(node_sets[n])) for n in node_sets],
    )
