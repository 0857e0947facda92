"""Tests for the ML jobs, evaluated on held-out data."""

import numpy as np
import pytest

from millrace.jobs import ads, sensors
from millrace.logs import AD_CLICKS, SENSOR_READINGS
from millrace.storage import materialize_with_metrics
from tests.support import (
    assert_same_rows,
    get_data_folder,
    query_rows,
    collect_sorted_rows,
    write_log,
)


@pytest.fixture(autouse=True, scope="module")
def session_that_has_observed(spark) -> None:
    """Make the session non-serializable by observing metrics, which is the state other jobs leave it in."""
    materialize_with_metrics(spark.range(1))


def test_click_scores_separate_held_out_bots(spark, tmp_path):
    folder = get_data_folder("sf0.1")
    result_df = ads.click_fraud_early_score(spark, folder, str(tmp_path))
    sql = """SELECT user_id, ad_id, make_timestamp(ts * 1000000)::DATE AS day, day = max(day) OVER (), count(*) > 100
             FROM ad_click_log WHERE user_id NOTNULL AND ad_id NOTNULL AND ts NOTNULL
             GROUP BY 1, 2, 3 HAVING count(*) >= 10"""
    assert_same_rows(
        collect_sorted_rows(result_df.drop("score")), query_rows(folder, sql)
    )

    scores = result_df.toPandas()
    assert scores.score.between(0, 1).all()
    bot_scores, human_scores = (
        scores[scores.held_out & (scores.over_cap == label)].score.to_numpy()
        for label in (True, False)
    )
    assert (bot_scores[:, None] > human_scores).mean() >= 0.8

    rescored_df = ads.click_fraud_early_score(
        spark, folder, model=str(tmp_path / "model")
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(result_df)


def write_clicks(folder, bursts: list[tuple]) -> str:
    """Write a click log with one user per burst, given as (day, seconds between clicks, click count)."""
    clicks = [
        (user_id, day * 86_400 + n * interval)
        for user_id, (day, interval, count) in enumerate(bursts)
        for n in range(count)
    ]
    rows = [
        (seq, user_id, 1, None, None, ts) for seq, (user_id, ts) in enumerate(clicks)
    ]
    write_log(folder / "ad_click_log.parquet", AD_CLICKS, rows)
    return str(folder)


def test_later_clicks_on_held_out_day_do_not_leak_into_scores(spark, tmp_path):
    training_bursts = [(0, 2, 120), (0, 3, 150), (0, 40, 12), (0, 90, 30), (0, 5, 9)]
    short_burst_rows, long_burst_rows = (
        collect_sorted_rows(
            ads.click_fraud_early_score(
                spark,
                write_clicks(tmp_path / str(count), [*training_bursts, (1, 2, count)]),
            )
        )
        for count in (10, 200)
    )
    assert [row[-2] for row in long_burst_rows] == [True, True, False, False, True]
    assert [row[-1] for row in short_burst_rows] == pytest.approx(
        [row[-1] for row in long_burst_rows]
    )


def test_click_scores_are_neutral_with_single_class_training_data(spark, tmp_path):
    folder = write_clicks(tmp_path, [(0, 40, 12), (1, 2, 150)])
    assert collect_sorted_rows(ads.click_fraud_early_score(spark, folder), "score") == [
        (0.5,),
        (0.5,),
    ]


HISTORIES_SQL = """
    SELECT seq, id, vc, lag(vc) OVER w, (ts % 3600 + 3600) % 3600 >= 2700 FROM sensor_readings
    WHERE id NOTNULL AND ts NOTNULL AND vc BETWEEN 0 AND 200
    WINDOW w AS (PARTITION BY id ORDER BY ts, seq) QUALIFY ts - lag(ts, 3) OVER w <= 15"""


def test_forecast_beats_previous_level_baseline_on_held_out_readings(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    result_df = sensors.sensor_level_forecast(spark, folder, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df.drop("predicted_level")),
        query_rows(folder, HISTORIES_SQL),
    )

    held_out = result_df.where("held_out").toPandas()
    error = np.linalg.norm(held_out.predicted_level - held_out.vc)
    assert error <= 0.65 * np.linalg.norm(held_out.previous_level - held_out.vc)
    assert collect_sorted_rows(
        sensors.sensor_level_forecast(spark, folder, model=str(tmp_path / "model"))
    ) == collect_sorted_rows(result_df)


def test_forecast_handles_edge_case_readings(spark, awkward_logs, tiny_slices):
    forecasts = collect_sorted_rows(sensors.sensor_level_forecast(spark, awkward_logs))
    assert_same_rows(
        [row[:-1] for row in forecasts], query_rows(awkward_logs, HISTORIES_SQL)
    )
    assert np.isfinite([row[-1] for row in forecasts]).all()


@pytest.mark.parametrize(
    ("start", "expected"),
    [(2700, 14), (0, 16)],
    ids=["no training rows", "one training row"],
)
def test_forecast_handles_insufficient_training_data(spark, tmp_path, start, expected):
    rows = [(n, "s", start + n, 10 + 2 * n) for n in range(4)]
    write_log(
        tmp_path / "sensor_readings.parquet",
        SENSOR_READINGS,
        rows,
        ["seq", "id", "ts", "vc"],
    )
    assert collect_sorted_rows(
        sensors.sensor_level_forecast(spark, str(tmp_path)), "predicted_level"
    ) == [(expected,)]
