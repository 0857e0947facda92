"""Size thresholds for choosing between Spark plans. Each is a session setting, and none affects results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Threshold:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of `df`, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Minimum rows per slice; a smaller slice is not worth the task overhead.
MIN_SLICE_ROWS = Threshold("spark.millrace.minSliceRows", 1_000)

# Maximum size of a broadcast table, in compressed bytes.
MAX_BROADCAST_BYTES = Threshold("spark.millrace.maxBroadcastBytes", 16 * 2**20)

# Above this many (row, window) pairs per task, ranking first prunes the keys that cannot reach the top N.
MAX_RANKED_PAIRS_PER_TASK = Threshold("spark.millrace.maxRankedPairsPerTask", 1_250_000)
