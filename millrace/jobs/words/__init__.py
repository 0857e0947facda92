"""Jobs that process text feeds."""

from millrace.jobs.words.counts import word_count, word_count_running, word_count_stream
from millrace.jobs.words.publish import publish_lines_to_topic
from millrace.jobs.words.repeats import session_arrival, sliding_arrival

__all__ = [
    "publish_lines_to_topic",
    "session_arrival",
    "sliding_arrival",
    "word_count",
    "word_count_running",
    "word_count_stream",
]
