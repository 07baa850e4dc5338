"""What daily loads make of orders, followed over the whole order feed in one plan.

Each load rebuilds an order from the rows that changed that day.  So its status can be wrong as long as
some of its items haven't changed again, and figures reported for earlier dates change afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.functions import rules
from retailpulse.functions.times import parse_feed_time
from retailpulse.sources.feeds import read_order_feed, table_path

ORDER = ("network_order_id", "network_transaction_id")
ITEM = ("seller_np_name", "provider_id", "category")
STATUSES = ("Delivered", "Cancelled", "In Process")
FIGURES = ("orders", "delivered", "cancelled")


def _time(name: str) -> Column:
    """A feed time; NULL unless it is valid and has nothing around it."""
    return F.when(F.length(name) == 19, parse_feed_time(name))


def _shared(statuses: list[Column]) -> Column:
    """The one status of ``STATUSES`` whose condition holds, or 'In Process' when several do."""
    held = F.array_compact(F.array(*[F.when(holds, name) for name, holds in zip(STATUSES, statuses)]))
    return F.when(F.size(held) == 1, held[0]).otherwise("In Process")


def changed_rows(feed: DataFrame) -> DataFrame:
    """Accepted feed rows with both ids and a change time: their order, item, status and times."""
    status = rules.repair_status(
        "order_status", _time("o_completed_at"), _time("f_order_delivered_at"), _time("o_cancelled_at")
    )
    category = rules.classify_category("seller_np_name", "domain", "item_category", "item_consolidated_category")
    rows = feed.where(rules.confirm_rejected("on_confirm_sync_response", "on_confirm_error_code") == 0).select(
        *[F.lower(c).alias(c) for c in ORDER],
        "seller_np_name",
        "provider_id",
        category.alias("category"),
        rules.canonical_status(status, "fulfillment_status").alias("status"),
        F.to_date(_time("o_created_at")).alias("order_date"),
        _time("row_updated_at").alias("changed_at"),
    )
    return rows.dropna(subset=[*ORDER, "changed_at"])


def drifted_orders(rows: DataFrame) -> DataFrame:
    """Orders whose status by their last load day's rows differs from that by each item's latest rows.

    Only the latest time of each status is kept per item: it tells both which statuses an item has now
    and which the order had on its last day.  So rows are combined before they are shuffled.
    """
    times = [f"at_{i}" for i in range(len(STATUSES))]
    latest = [F.max(F.when(F.col("status") == s, F.col("changed_at"))).alias(t) for s, t in zip(STATUSES, times)]
    items = rows.groupBy(*ORDER, *ITEM).agg(*latest).withColumn("last", F.greatest(*times))
    now = [F.max(F.col(t).eqNullSafe(F.col("last"))).alias(f"now_{t}") for t in times]
    days = items.groupBy(*ORDER, F.to_date("last").alias("day")).agg(
        F.count("*").alias("items"), *[F.max(t).alias(t) for t in times], *now
    )
    orders = days.groupBy(*ORDER).agg(
        F.max("day").alias("last_load_day"),
        (F.sum("items") - F.max_by("items", "day")).alias("missed_items"),
        *[F.max(t).alias(t) for t in times],
        *[F.max(f"now_{t}").alias(f"now_{t}") for t in times],
    )
    loaded = _shared([F.to_date(t) == F.col("last_load_day") for t in times])
    current = _shared([F.col(f"now_{t}") for t in times])
    return orders.select(
        *ORDER, "last_load_day", loaded.alias("loaded_status"), current.alias("current_status"), "missed_items"
    ).where("loaded_status != current_status")


def restated_figures(rows: DataFrame) -> DataFrame:
    """Per load day, the order figures of dates and categories that it changes, and by how much.

    An order's change of state takes it out of its old group and puts it into the new one.  The sum of
    these effects over the days is the figure that was reported after each.
    """
    statuses = F.collect_set("status")
    states = rows.groupBy(*ORDER, F.to_date("changed_at").alias("load_day")).agg(
        F.struct(
            F.max("order_date").alias("order_date"),
            rules.collapse_category(F.array_join(F.array_sort(F.collect_set("category")), ",")).alias("category"),
            F.when(F.size(statuses) == 1, statuses[0]).otherwise("In Process").alias("status"),
        ).alias("state")
    )
    before = F.lag("state").over(Window.partitionBy(*ORDER).orderBy("load_day"))
    moves = states.withColumn("before", before).where("NOT state <=> before")
    sides = F.array(
        F.struct(F.col("before").alias("state"), F.lit(-1).alias("n")), F.struct("state", F.lit(1).alias("n"))
    )
    effects = moves.select("load_day", F.inline(sides)).where("state IS NOT NULL")
    counted = (F.lit(True), F.col("state.status") == "Delivered", F.col("state.status") == "Cancelled")
    changes = effects.groupBy("load_day", "state.order_date", "state.category").agg(
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(f"{f}_change") for f, c in zip(FIGURES, counted)]
    )
    changes = changes.where(" OR ".join(f"{f}_change != 0" for f in FIGURES))
    so_far = Window.partitionBy("order_date", "category").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "load_day",
        "order_date",
        "category",
        *[F.sum(f"{f}_change").over(so_far).alias(f) for f in FIGURES],
        *[f"{f}_change" for f in FIGURES],
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_rows(read_order_feed(spark, table_path(data_dir, "order_feed")))


def partial_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the feed whose status the daily loads leave wrong, with the items that their last load missed."""
    return drifted_orders(_rows(spark, data_dir))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each load day changes the order figures per order date and category that were reported before."""
    return restated_figures(_rows(spark, data_dir))
