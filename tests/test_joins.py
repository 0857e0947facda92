"""Tests for skewed joins and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from millrace.jobs import ingest, logins, orders, sensors
from millrace.operators.components import connected_components
from millrace.operators.joins import band_join
from millrace.plans.joins import lookup_join, salted_join
from millrace.session import default_settings
from millrace.streaming.job import StreamJob, StreamOptions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def test_lookup_join_without_broadcast_spreads_hot_key_across_partitions(
    spark, no_broadcasts
):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_rows = collect_sorted_rows(
            lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert sorted(row[1] for row in joined_rows) == list(range(30_000))
    assert all(
        value == (key + 1 if key < 20_000 else None) for key, _, value, _ in joined_rows
    )
    assert (
        len({partition_id for key, _, _, partition_id in joined_rows if key == 0}) >= 6
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_log_files_strict,
        logins.failed_login_rings,
        orders.order_settlement_from_lines,
        sensors.timer_event,
    ],
)
def test_jobs_match_sql_without_broadcast_joins(
    spark, awkward_logs, no_broadcasts, job
):
    assert_matches_sql(job(spark, awkward_logs), job, awkward_logs)


def test_salted_join_emits_each_pair_once_with_skew_on_both_sides(spark, no_broadcasts):
    left = [
        (key, n)
        for n, key in enumerate(["both"] * 20 + ["left"] * 20 + ["right", "cold", None])
    ]
    right = [
        (key, n)
        for n, key in enumerate(["both"] * 20 + ["right"] * 20 + ["left", "cold", None])
    ]
    joined_df = salted_join(
        spark.createDataFrame(left, "key string, a int"),
        spark.createDataFrame(right, "key string, b int"),
        ["key"],
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key and key == right_key
        ],
    )


def test_stream_stream_band_join(spark, tmp_path):
    spark.range(-12, 12).withColumn("key", F.lit("k")).write.parquet(
        str(tmp_path / "feed")
    )
    left_df, right_df = (
        spark.readStream.schema("id bigint, key string")
        .parquet(str(tmp_path / "feed"))
        .withColumnRenamed("id", name)
        for name in "ab"
    )
    job = StreamJob(spark, str(tmp_path), StreamOptions("drain"))
    pairs_df = job.append_all(
        band_join(left_df, right_df, ["key"], "a", "b", 3), "pairs"
    )
    assert collect_sorted_rows(pairs_df, "a", "b") == [
        (a, b) for a in range(-12, 12) for b in range(-12, 12) if abs(a - b) <= 3
    ]


def collect_group_members(labels_df):
    rows = collect_sorted_rows(
        labels_df.groupBy("label").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    return [members for (members,) in rows]


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 500)
    chains = [nodes[:200], nodes[200:202], sorted(nodes[202:300])]
    star = nodes[300:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (leaf, star[0]) for leaf in star
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_group_members(labels_df) == sorted(map(sorted, [*chains, star]))
    assert "Arrow" not in get_physical_plan(
        labels_df
    ) and "Coalesce" not in get_physical_plan(labels_df)


def test_connected_components_on_string_nodes_without_broadcast_joins(
    spark, no_broadcasts
):
    edges = [("d", "b"), ("a", "d"), ("x", "y"), ("z", "z"), ("c", None)]
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert collect_group_members(labels_df) == [["a", "b", "d"], ["x", "y"]]
