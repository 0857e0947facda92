"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from millrace.jobs import sensors, traffic
from millrace.logs import USER_BEHAVIOR
from tests.support import get_data_folder, query_rows, collect_sorted_rows, write_log

HOUR_START_SQL = "ts - (ts % 3600 + 3600) % 3600"
DAY_START_SQL = "ts - (ts % 86400 + 86400) % 86400"


@pytest.fixture(params=["sample", "awkward", "crowded"])
def behavior(request, awkward_logs, tmp_path) -> str:
    if request.param != "crowded":
        return awkward_logs if request.param == "awkward" else get_data_folder("sf0.1")
    # One hour with cardinality far above sketch capacity: item -1 has exactly 1% of views, item -2 just under 0.5%.
    items = [-1 if n % 100 == 0 else -2 if n % 201 == 1 else n for n in range(100_000)]
    rows = [(n, n, item, 1, "pv", n % 3600) for n, item in enumerate(items)]
    write_log(tmp_path / "user_behavior.parquet", USER_BEHAVIOR, rows)
    return str(tmp_path)


def test_unique_visitor_estimates_within_error_bounds(spark, behavior):
    exact_counts = {}
    for grain, start_sql in (("hour", HOUR_START_SQL), ("day", DAY_START_SQL)):
        sql = f"""SELECT {start_sql}, count(*), count(DISTINCT user_id) FROM user_behavior
                  WHERE behavior = 'pv' AND user_id NOTNULL AND ts NOTNULL GROUP BY 1"""
        exact_counts |= {
            (grain, period): counts for period, *counts in query_rows(behavior, sql)
        }
    estimates = collect_sorted_rows(traffic.approx_unique_visitors(spark, behavior))
    assert len(estimates) == len(exact_counts)
    for grain, period, views, visitors in estimates:
        assert views == exact_counts[grain, period][0]
        assert visitors == pytest.approx(
            exact_counts[grain, period][1], rel=0.05, abs=2
        )


def test_frequent_item_estimates_within_error_bounds(spark, behavior):
    sql = f"""SELECT {HOUR_START_SQL} AS start, item_id, count(*), (sum(count(*)) OVER (PARTITION BY start))::BIGINT
              FROM user_behavior WHERE behavior = 'pv' AND item_id NOTNULL AND ts NOTNULL GROUP BY 1, 2"""
    estimates = {
        (hour, item): counts
        for hour, item, *counts in collect_sorted_rows(
            traffic.approx_hot_items(spark, behavior)
        )
    }
    for hour, item, views, hour_views in query_rows(behavior, sql):
        if estimate := estimates.pop((hour, item), None):
            assert views >= 0.005 * hour_views
            assert estimate == [
                hour_views,
                pytest.approx(views, abs=0.005 * hour_views),
            ]
        else:
            assert views < 0.01 * hour_views
    assert not estimates


@pytest.mark.parametrize("is_sample", [True, False])
def test_delay_quantiles_within_rank_error(spark, awkward_logs, is_sample):
    folder = get_data_folder("sf0.1") if is_sample else awkward_logs
    sql = """SELECT gateway, floor(epoch(arrival_ts) / 3600) * 3600, list_sort(list(epoch_ms(arrival_ts) - ts * 1000))
             FROM sensor_readings WHERE ts NOTNULL GROUP BY 1, 2"""
    exact_delays = {
        (gateway, hour): delays for gateway, hour, delays in query_rows(folder, sql)
    }
    estimates = collect_sorted_rows(sensors.arrival_delay_quantiles(spark, folder))
    assert len(estimates) == len(exact_delays)
    for gateway, hour, count, *quantiles, max_delay in estimates:
        delays = exact_delays[gateway, hour]
        assert (count, max_delay) == (len(delays), delays[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
