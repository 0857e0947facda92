"""A fixed-size Bloom filter that lets most rows skip a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.thresholds import Threshold
from millrace.storage import materialize

# Maximum number of 64-bit words in the bitmap table. This bound makes the table safe to broadcast.
BLOOM_FILTER_WORDS = Threshold("spark.millrace.sieveWords", 2**20)


class BloomFilter:
    """Approximate membership test for a set of keys. False positives are possible; false negatives are not."""

    def __init__(self, rows: DataFrame, key: Column):
        self._size = BLOOM_FILTER_WORDS.of(rows)
        masks_df = rows.select(
            self._word(key).alias("_word"), _bit_mask(key).alias("_bits")
        )
        self._words = materialize(
            masks_df.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those whose key may be in the filter and those whose key is not, without a shuffle."""
        joined_df = rows.withColumn("_word", self._word(key)).join(
            F.broadcast(self._words), "_word", "left"
        )
        might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(key)) != 0
        return joined_df.filter(might_contain).drop("_word", "_bits"), joined_df.filter(
            ~might_contain
        ).drop("_word", "_bits")

    def _word(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._size))


def _bit_mask(key: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(F.xxhash64(key), 58).cast("int"),
    )
