"""Tests for tag-based routing, side outputs, unions and bucketing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.jobs import sensors, shaping
from millrace.jobs.shaping.activity import merge_activity
from millrace.logs import AD_CLICKS, LOGINS, USER_BEHAVIOR
from millrace.operators.routing import split_by_condition, select_tagged, tag_rows
from millrace.sources.collection import from_collection
from millrace.streaming.job import StreamJob
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    query_rows,
    collect_sorted_rows,
    write_lines,
)


def test_first_matching_rule_assigns_all_its_tags(spark):
    level_col = F.col("level")
    rules = [(level_col < 2, ["low", "safe"]), (level_col < 4, ["safe"])]
    tagged_df = tag_rows(from_collection(spark, [1, 3, 9, None], "level int"), rules)
    assert collect_sorted_rows(select_tagged(tagged_df, "low"), "level") == [(1,)]
    assert collect_sorted_rows(select_tagged(tagged_df, "safe", "low"), "level") == [
        (1,),
        (3,),
    ]


def test_reading_with_two_tags_is_routed_to_both_outputs(spark, tmp_path):
    write_lines(tmp_path / "log.csv", ["s,1,10", "s,2,99"])
    rules = [(F.col("vc") > 90, ["page", "archive"]), (F.lit(True), ["archive"])]
    sensors.route_level_bands(
        spark, str(tmp_path / "log.csv"), str(tmp_path), rules=rules
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bands/label=page")), "vc"
    ) == [(99,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bands/label=archive")), "vc"
    ) == [(10,), (99,)]


def test_null_condition_routes_row_to_main_output(spark):
    main_df, side_df = split_by_condition(
        from_collection(spark, [5, 6, None], "level int"), F.col("level") > 5
    )
    assert (
        collect_sorted_rows(main_df, "level"),
        collect_sorted_rows(side_df, "level"),
    ) == ([(None,), (5,)], [(6,)])


def test_connect_two_inputs_accepts_literal_records(spark):
    mapped_df = shaping.connect_two_inputs(
        spark, "unused", readings=[("s", 1, 2)], lists=[[], [2**31 - 1, None]]
    )
    assert collect_sorted_rows(mapped_df) == [
        ("number", 2, 0, "2147483648"),
        ("number", 2, 1, None),
        ("sensor", 1, 0, "s"),
    ]


def test_streaming_union_matches_batch_union(spark, awkward_logs):
    job = StreamJob(spark, None)
    streams = (
        job.read(awkward_logs, log, *log.types)
        for log in (USER_BEHAVIOR, AD_CLICKS, LOGINS)
    )
    assert_matches_sql(
        job.append_all(merge_activity(*streams), "activity"),
        shaping.union_user_logs,
        awkward_logs,
    )


def test_key_by_sensor_assigns_each_sensor_to_one_bucket(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    rows = collect_sorted_rows(
        sensors.key_by_sensor(spark, folder, str(tmp_path), buckets=3)
    )
    assert_same_rows(
        [row[:4] for row in rows],
        query_rows(folder, "SELECT seq, id, ts, vc FROM sensor_readings"),
    )
    assert len({(row[1], row[4]) for row in rows}) == len({row[1] for row in rows})
    assert {row[4:] for row in rows} == {(0, 3), (1, 3), (2, 3)}
    assert len(list(tmp_path.glob("buckets/bucket_no=*"))) == 3


def test_shuffle_distributes_rows_evenly_despite_skew(spark):
    folder = get_data_folder("sf0.01")
    rows = collect_sorted_rows(shaping.shuffle_rows(spark, folder))
    assert_same_rows(
        [row[:6] for row in rows], query_rows(folder, "SELECT * FROM user_behavior")
    )
    [(hottest_item, _)] = Counter(row[2] for row in rows).most_common(1)
    for subset in (rows, [row for row in rows if row[2] == hottest_item]):
        bucket_sizes = Counter(row[6] for row in subset)
        assert [bucket_sizes[bucket] for bucket in range(8)] == pytest.approx(
            [len(subset) / 8] * 8, rel=0.2
        )


def test_shuffle_rejects_single_bucket(spark, awkward_logs):
    with pytest.raises(ValueError, match="at least 2"):
        shaping.shuffle_rows(spark, awkward_logs, buckets=1)
