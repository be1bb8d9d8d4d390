"""Tests for data skew handling: hot key detection, result correctness and partition balance."""

import statistics
from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertide.analytics.capture import count_redeliveries
from ordertide.models.staging import add_quality_flags
from ordertide.operators.curation import build_curated_rows
from ordertide.operators.ranking import exact_medians, with_descending_rank
from ordertide.operators.skew import (
    broadcast_if_small,
    build_hot_key_filter,
    lookup,
    with_group_aggregate,
)
from ordertide.operators.versions import transform_versions
from tests.plans import physical_plan
from tests.rows import make_df, values

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session without partition coalescing or auto-broadcast, to mimic large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def feed(cluster):
    """Return a skewed change feed.

    Order 0 has a third of the rows, all with the same business key. Other orders have one row each.
    """
    return cluster.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS order_id",
        "if(id % 3 = 0, NULL, id) AS customer_id",
        "1L AS product_id",
        "1 AS quantity",
        "9.99 AS unit_price",
        "'pending' AS status",
        "TIMESTAMP_NTZ '2025-03-01' AS created_at",
        "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 SECOND AS updated_at",
        "TIMESTAMP_NTZ '2025-03-02' AS batch_ts",
    )


def measure_max_task_share(df):
    """Return the fraction of rows in the largest partition.

    All columns are collected so that the optimizer cannot prune any shuffle.
    """
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_key_filter_matches_only_dominant_keys(feed):
    assert values(
        feed.filter(build_hot_key_filter(feed, ["order_id"]))
        .select("order_id")
        .distinct()
    ) == [0]
    assert build_hot_key_filter(feed, ["updated_at"]) is None
    assert build_hot_key_filter(feed.limit(0), ["order_id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_regular_join(cluster, feed, how):
    orders_df = feed.select("order_id", "updated_at")
    lookup_df = cluster.range(0, NUM_ROWS, 2).selectExpr(
        "id AS order_id", "-id AS found"
    )
    joined_df = lookup(
        orders_df,
        lookup_df,
        ["order_id"],
        build_hot_key_filter(orders_df, ["order_id"]),
        how,
    )
    assert values(joined_df) == values(orders_df.join(lookup_df, "order_id", how))
    assert measure_max_task_share(joined_df) < 0.2


def test_group_aggregate_treats_null_keys_as_equal_and_distinct_from_zero(spark):
    df = make_df(spark, "a long, b long", [(None, 1), (None, 1), (1, None), (0, 1)])
    group_sizes_df = with_group_aggregate(
        df, ["a", "b"], "size", F.count("*")
    ).distinct()
    assert values(group_sizes_df) == [(None, 1, 2), (0, 1, 1), (1, None, 1)]


def test_hot_business_key_duplicates_are_flagged_without_partition_skew(feed):
    flagged_df = add_quality_flags(feed)
    assert flagged_df.filter("is_duplicate").count() == NUM_ROWS // 3
    assert measure_max_task_share(flagged_df) < 0.2


def test_tied_hot_key_rows_are_curated_without_partition_skew(feed):
    curated_df = build_curated_rows(
        feed.withColumn("updated_at", F.col("created_at")), feed
    )
    assert curated_df.filter("record_type = 'UPDATE'").count() == NUM_ROWS
    assert measure_max_task_share(curated_df) < 0.2


def test_adjacent_hot_key_versions_match_lag_and_lead_across_partitions(feed):
    actual_df = transform_versions(
        feed, lambda df, add_neighbours: add_neighbours(df, "updated_at")
    )
    window = Window.partitionBy("order_id").orderBy("updated_at")
    expected_df = feed.select(
        "updated_at",
        F.lag("updated_at").over(window).alias("previous"),
        F.lead("updated_at").over(window).alias("following"),
        (F.row_number().over(window) - 1).alias("rows_before"),
        (F.row_number().over(window.orderBy(F.desc("updated_at"))) - 1).alias(
            "rows_after"
        ),
    )
    neighbour_columns = (
        "previous.updated_at",
        "following.updated_at",
        "rows_before",
        "rows_after",
    )
    assert values(actual_df, "updated_at", *neighbour_columns) == values(expected_df)
    assert measure_max_task_share(actual_df) < 0.25


def test_redelivery_counts_are_exact_for_heavily_duplicated_rows(feed):
    original_df = feed.withColumn("updated_at", F.col("created_at"))
    replay_df = original_df.withColumn("batch_ts", F.expr("batch_ts + INTERVAL 1 DAY"))
    columns = "new_images", "repeated_rows", "redelivered_rows", "is_replay"
    assert values(count_redeliveries(original_df.union(replay_df)), *columns) == [
        (0, 0, NUM_ROWS, True),
        (NUM_ROWS * 2 // 3 + 1, NUM_ROWS // 3 - 1, 0, False),
    ]


def test_table_is_broadcast_only_within_row_limit(cluster):
    def get_join_plan(max_rows):
        small_df = broadcast_if_small(cluster.range(10), max_rows)
        return physical_plan(cluster.range(100).join(small_df, "id"))

    assert "Broadcast" in get_join_plan(max_rows=10)
    assert "Broadcast" not in get_join_plan(max_rows=9)


@pytest.fixture(scope="module")
def amounts():
    """Return odd- and even-sized groups of amounts with ties, spanning zero and band boundaries."""
    rng = Random(5)
    sizes = {"one": 1, "two": 2, "odd": 301, "even": 300}
    return {
        group: [Decimal(rng.randrange(-40, 40) * 25) / 10 for _ in range(size)]
        for group, size in sizes.items()
    }


def test_banded_ranks_are_exact(spark, amounts):
    numbers = amounts["odd"]
    df = make_df(
        spark, "value decimal(10,2)", [(number,) for number in [*numbers, None]]
    )
    expected = [
        (number, 1 + sum(other > number for other in numbers)) for number in numbers
    ]
    ranked_df = with_descending_rank(df, "value", "rank", band_width=10)
    assert values(ranked_df) == [(None, None), *sorted(expected)]


def test_banded_medians_are_exact(spark, amounts):
    rows = [
        (group, number)
        for group, numbers in amounts.items()
        for number in [*numbers, None]
    ]
    medians_df = exact_medians(
        make_df(spark, "k string, v decimal(10,2)", rows), ["k"], "v", 10
    )
    assert values(medians_df, "k", "size", "total", "median") == [
        (group, len(numbers), sum(numbers), statistics.median(numbers))
        for group, numbers in sorted(amounts.items())
    ]
