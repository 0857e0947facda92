"""Tests for physical query plans and scratch storage."""

import re

import pytest

from millrace.jobs import ads, orders, sensors, traffic
from millrace.storage import (
    OwnFolders,
    SharedPath,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support import get_data_folder, get_physical_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (traffic.hot_items, 2),
        (traffic.hourly_page_views, 1),
        (traffic.visitor_sessions, 1),
        (ads.click_cap_filter, 1),
        (ads.capped_click_windows, 2),
        (orders.order_timeout, 1),
        (orders.reconcile_unmatched, 2),
        (sensors.count_tumbling, 1),
        (sensors.session_event, 2),
        (sensors.watermark_bounded, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, job, shuffles
):
    plan = get_physical_plan(job(spark, get_data_folder("sf0.01")))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|NestedLoop|Cartesian", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(
        traffic.hourly_page_views(spark, get_data_folder("sf0.01"))
    )
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(behavior,pv\)", plan)
    assert "ReadSchema: struct<behavior:string,ts:bigint>" in plan


def test_click_cap_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(ads.click_cap_filter(spark, get_data_folder("sf0.01"))),
    )


def test_global_running_aggregate_uses_all_partitions(spark):
    plan = get_physical_plan(
        traffic.page_views_running(spark, get_data_folder("sf0.01"))
    )
    assert "SinglePartition" not in plan
    assert re.search(r"Exchange shufflepartitionidpassthrough\(.*, 8\)", plan)


def test_running_distinct_count_summarizes_slices_without_rescanning_log(spark):
    plan = get_physical_plan(
        traffic.unique_visitors_running(spark, get_data_folder("sf0.01"))
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*behavior#", plan)) == 1


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = SharedPath(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    assert files
    assert all(
        SharedPath(spark, file).qualified().startswith(checkpoint_dir.qualified())
        for file in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope():
        inner_folder = create_scratch_folder(spark)
    assert outer_folder.exists()
    assert not inner_folder.exists()


def test_cleanup_preserves_preexisting_folder(spark, tmp_path):
    folders = OwnFolders()
    folders.make(SharedPath(spark, str(tmp_path)))
    folders.remove()
    assert tmp_path.exists()
