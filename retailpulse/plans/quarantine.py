"""Order feed rows that can never reach the order table, set aside with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions import rules
from retailpulse.functions.times import parse_feed_time
from retailpulse.schemas import ORDER_FEED_COLUMNS
from retailpulse.sources.feeds import read_order_feed, table_path
from retailpulse.sources.tables import new_run_folder

TIMES = (
    "o_created_at",
    "o_completed_at",
    "o_cancelled_at",
    "f_order_picked_up_at",
    "f_packed_at",
    "f_order_delivered_at",
    "promised_time_to_deliver_from_on_confirm",
    "promised_time_to_deliver_from_on_select",
)


def is_feed_time(column: str) -> Column:
    """Whether a text is a real time, written in full and without anything around it; never NULL."""
    text = F.col(column)
    return parse_feed_time(text).isNotNull() & (F.length(text) == 19)


def rejection_reasons() -> Column:
    """All reasons that keep a feed row out of the order table, joined by ', '; empty if there are none."""
    malformed = F.lit(False)
    for column in TIMES:
        malformed = malformed | (F.col(column).isNotNull() & ~is_feed_time(column))
    reasons = {
        "no change time": ~F.coalesce(is_feed_time("row_updated_at"), F.lit(False)),
        "no order id": F.col("network_order_id").isNull(),
        "no transaction id": F.col("network_transaction_id").isNull(),
        "rejected": rules.confirm_rejected("on_confirm_sync_response", "on_confirm_error_code") == 1,
        "malformed time": malformed,
    }
    return F.concat_ws(", ", *[F.when(holds, reason) for reason, holds in reasons.items()])


def split_feed(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``feed`` below ``path`` in one pass, and return its (accepted, quarantined) rows.

    Together they are the feed, repeated rows included; quarantined rows have their ``reasons``.
    """
    rows = feed.select(*ORDER_FEED_COLUMNS, rejection_reasons().alias("reasons"))
    rows = rows.withColumn("quarantined", F.col("reasons") != "")
    rows.write.partitionBy("quarantined").parquet(path)
    written = feed.sparkSession.read.schema(rows.schema).parquet(path)
    return written.where("NOT quarantined").select(*ORDER_FEED_COLUMNS), written.where("quarantined").drop("quarantined")


def order_feed_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The feed rows to correct and send again; both parts are written to a new folder below ``root``
    (default: the session's shared folder)."""
    feed = read_order_feed(spark, table_path(data_dir, "order_feed"))
    path = new_run_folder(spark, "order_feed_quarantine")
    if root:
        path = f"{root}/order_feed_quarantine/{path.rsplit('/', 1)[-1]}"
    return split_feed(feed, path)[1]
