"""Jobs that process water level sensor readings."""

from millrace.jobs.sensors.alerts import rising_level_alert, rising_level_alert_stream
from millrace.jobs.sensors.episodes import high_water_episodes
from millrace.jobs.sensors.exports import (
    index_sensor_documents,
    insert_sensor_rows,
    insert_sensor_rows_stream,
    upsert_latest_level,
)
from millrace.jobs.sensors.forecast import sensor_level_forecast
from millrace.jobs.sensors.lateness import (
    allowed_lateness,
    allowed_lateness_stream,
    arrival_delay_quantiles,
    bounded_flush,
    late_side_output,
    watermark_ascending,
    watermark_bounded,
    watermark_multi_input,
    watermark_multi_input_stream,
    watermark_periodic,
    watermark_punctuated,
)
from millrace.jobs.sensors.levels import (
    keyed_process_count,
    keyed_state,
    resumable_count,
    rolling_level_extremes,
    rolling_level_extremes_stream,
    rolling_level_reduce,
    rolling_level_reduce_stream,
)
from millrace.jobs.sensors.routing import (
    high_level_side_output,
    key_by_sensor,
    map_with_task_context,
    route_level_bands,
)
from millrace.jobs.sensors.status import stream_as_table, topic_to_sensor_status
from millrace.jobs.sensors.timers import (
    live_clock_windows,
    sensor_silence_alerts,
    timer_arrival,
    timer_event,
    timer_event_stream,
)
from millrace.jobs.sensors.windows import (
    count_sliding,
    count_tumbling,
    session_event,
    sliding_event,
    tumbling_arrival,
    tumbling_event,
    window_aggregate,
    window_aggregate_stream,
    window_all_count,
    window_all_time,
    window_contents,
    window_contents_stream,
    window_reduce,
)

__all__ = [
    "allowed_lateness",
    "allowed_lateness_stream",
    "arrival_delay_quantiles",
    "bounded_flush",
    "count_sliding",
    "count_tumbling",
    "high_level_side_output",
    "high_water_episodes",
    "index_sensor_documents",
    "insert_sensor_rows",
    "insert_sensor_rows_stream",
    "key_by_sensor",
    "keyed_process_count",
    "keyed_state",
    "late_side_output",
    "live_clock_windows",
    "map_with_task_context",
    "resumable_count",
    "rising_level_alert",
    "rising_level_alert_stream",
    "rolling_level_extremes",
    "rolling_level_extremes_stream",
    "rolling_level_reduce",
    "rolling_level_reduce_stream",
    "route_level_bands",
    "sensor_level_forecast",
    "sensor_silence_alerts",
    "session_event",
    "sliding_event",
    "stream_as_table",
    "timer_arrival",
    "timer_event",
    "timer_event_stream",
    "topic_to_sensor_status",
    "tumbling_arrival",
    "tumbling_event",
    "upsert_latest_level",
    "watermark_ascending",
    "watermark_bounded",
    "watermark_multi_input",
    "watermark_multi_input_stream",
    "watermark_periodic",
    "watermark_punctuated",
    "window_aggregate",
    "window_aggregate_stream",
    "window_all_count",
    "window_all_time",
    "window_contents",
    "window_contents_stream",
    "window_reduce",
]
