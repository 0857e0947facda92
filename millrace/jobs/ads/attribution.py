"""Last-click attribution of purchases to ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import DAY
from millrace.logs import AD_CLICKS, USER_BEHAVIOR
from millrace.operators.joins import as_of_join
from millrace.sinks.tables import publish_table
from millrace.sources.files import resolve_sibling_source, read_log

_CLICK_COLUMNS = ("user_id", "ts", "seq", "ad_id")


def ad_click_attribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clicks: str | None = None,
    within: int = DAY
) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click in the preceding 24 hours, if any.

    Clicks are ordered by event time, and ties go to the later arrival. Set `clicks` to the click log source
    if it is not stored alongside the behavior log in `source`.
    """
    behavior = read_log(
        spark, source, USER_BEHAVIOR, "seq", "user_id", "item_id", "ts", "behavior"
    )
    purchases = behavior.filter(
        (F.col("behavior") == "buy") & all_not_null("user_id", "ts")
    ).drop("behavior")
    ad_clicks = read_log(
        spark,
        clicks or resolve_sibling_source(spark, source, AD_CLICKS),
        AD_CLICKS,
        *_CLICK_COLUMNS
    ).filter(all_not_null(*_CLICK_COLUMNS))
    attributed = as_of_join(
        purchases, ad_clicks, ["user_id"], "ts", within, "click"
    ).select(
        *purchases.columns,
        F.col("click.seq").alias("click_seq"),
        "click.ad_id",
        F.col("click.ts").alias("click_ts")
    )
    return publish_table(attributed, output, "attributed_purchases")
