"""The order status fact and the reports built on it.

The fact is the stored order table restricted to recent orders (``date >= since``), with the
provider key and the 40 row-level measures of ``retailpulse.functions.measures``.  Open orders
measure their breach time against an explicit ``as_of`` time, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.functions import rules
from retailpulse.functions.measures import all_measures
from retailpulse.functions.times import as_timestamp, fractional_seconds, validate_day
from retailpulse.sources.feeds import read_order_table, table_path

# First order date reported by the recent-orders view.
DEFAULT_SINCE = dt.date(2025, 8, 1)

# Dimensions of the fact, in order.
FACT_DIMENSIONS = (
    "date",
    "seller_np",
    "buyer_np",
    "network_order_id",
    "provider_key",
    "provider_id",
    "seller_name",
    "seller_pincode",
    "delivery_pincode",
    "cancellation_code",
    "created_at",
    "updated_at",
    "shipped_at",
    "ready_to_ship",
    "promised_time",
    "domain",
    "on_time_del",
    "tat_dif",
    "tat_diff_days",
    "day_diff",
    "min_diff",
    "tat_time",
    "category",
    "consolidated_category",
)


def recent_orders(orders: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Order rows dated on or after ``since``, with the lower-cased provider key."""
    since = validate_day(since)
    return orders.where(F.col("date") >= F.lit(since)).withColumn(
        "provider_key", rules.provider_key("seller_np", "provider_id", fold_seller=True)
    )


def with_measures(orders: DataFrame, as_of) -> DataFrame:
    """Order rows (with provider key) plus the 40 measures; status and weight are kept too."""
    measures = all_measures(F.lit(as_timestamp(as_of)).cast("timestamp_ntz"))
    return orders.select(
        *FACT_DIMENSIONS,
        "network_order_status",
        "no_key",
        *[c.alias(name) for name, c in measures.items()],
    )


def order_status_fact(orders: DataFrame, since=DEFAULT_SINCE, as_of=None) -> DataFrame:
    """The status fact over recent orders.  ``as_of`` defaults to the latest update time stored."""
    if as_of is None:
        as_of = default_as_of(orders)
    return with_measures(recent_orders(orders, since), as_of)


def default_as_of(orders: DataFrame) -> dt.datetime:
    """The table's latest ``updated_at`` (one aggregate), standing in for "now" of the snapshot."""
    value = orders.select(F.max("updated_at")).collect()[0][0]
    return value or dt.datetime(DEFAULT_SINCE.year, DEFAULT_SINCE.month, DEFAULT_SINCE.day)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_table(spark, table_path(data_dir, "order_history"))


def _sum(name: str) -> Column:
    return F.sum(F.col(f"`{name}`")).cast("bigint")


def status_summary(fact: DataFrame, by=("date", "category")) -> DataFrame:
    """Summed order counters, distinct buyer apps and average turnaround per ``by`` group."""
    return fact.groupBy(*by).agg(
        _sum("Confirmed").alias("confirmed"),
        _sum("Delivered").alias("delivered"),
        _sum("Cancelled").alias("cancelled"),
        _sum("In Process").alias("in_process"),
        _sum("DBO").alias("dbo"),
        _sum("Delivered beyond TAT").alias("delivered_beyond_tat"),
        _sum("Cancellation code cal").alias("cancellation_codes"),
        F.sum("`On time deliveries`").alias("on_time_deliveries"),
        F.count_distinct("buyer_np").alias("distinct_buyers"),
        F.avg("`Average TAT (in mins)`").alias("avg_tat_mins"),
        F.avg("`Avg Delivery (mins)`").alias("avg_delivery_mins"),
    )


def daily_status_summary(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, as_of=None) -> DataFrame:
    """Per order date and category: the status summary of the recent status fact."""
    return status_summary(order_status_fact(_orders(spark, data_dir), since, as_of or since))


def category_kpis(fact: DataFrame) -> DataFrame:
    """Per category: confirmed, delivered, delivered-by-promise and on-time orders."""
    return fact.groupBy("category").agg(
        _sum("Confirmed").alias("confirmed"),
        _sum("Delivered").alias("delivered"),
        _sum("DBO").alias("dbo"),
        F.sum("`On time deliveries`").alias("on_time_deliveries"),
    )


def category_delivery_kpis(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, as_of=None) -> DataFrame:
    """Per category, confirmed, delivered and on-time orders over the recent status fact."""
    return category_kpis(order_status_fact(_orders(spark, data_dir), since, as_of or since))


def seller_scorecard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly seller-app scorecard over every dated order row (no cutoff)."""
    orders = _orders(spark, data_dir)
    as_of = as_of if as_of is not None else default_as_of(orders)
    dated = orders.where(F.col("date").isNotNull()).withColumn(
        "provider_key", rules.provider_key("seller_np", "provider_id", fold_seller=True)
    )
    fact = with_measures(dated, as_of).withColumn("month", F.trunc("date", "month"))
    out = fact.groupBy("seller_np", "month").agg(
        _sum("Confirmed").alias("confirmed"),
        _sum("Delivered").alias("delivered"),
        _sum("Cancelled").alias("cancelled"),
        _sum("DBO").alias("dbo"),
        F.avg("`Avg Delivery (mins)`").alias("avg_delivery_mins"),
    )
    def rate(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return out.select(
        "seller_np",
        "month",
        "confirmed",
        "delivered",
        "cancelled",
        "dbo",
        rate("cancelled", "confirmed").alias("cancel_rate"),
        rate("dbo", "delivered").alias("on_time_rate"),
        "avg_delivery_mins",
    )


def breach_time_summary(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, as_of=None) -> DataFrame:
    """Per category and status: rows, mean and maximum hours past the promise."""
    fact = order_status_fact(_orders(spark, data_dir), since, as_of)
    return fact.groupBy("category", "network_order_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("`Breach (hrs)`").alias("avg_breach_hrs"),
        F.max("`Breach (hrs)`").alias("max_breach_hrs"),
    )


def open_order_aging(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per seller app: open orders at ``as_of``, those past their promise (and by a day), and
    the oldest creation time."""
    orders = _orders(spark, data_dir)
    as_of = F.lit(as_timestamp(as_of if as_of is not None else default_as_of(orders))).cast("timestamp_ntz")
    open_rows = orders.where((F.col("network_order_status") == "In Process") & (F.col("no_key") == 1))
    overdue = fractional_seconds("promised_time", as_of)
    return open_rows.groupBy("seller_np").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.count(F.when(F.col("promised_time") < as_of, 1)).alias("past_promise"),
        F.count(F.when(overdue > 24 * 3600, 1)).alias("past_promise_24h"),
        F.min("created_at").alias("oldest_created"),
    )


def top_sellers_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each order date, the ``k`` seller apps with the most orders, ranked."""
    orders = _orders(spark, data_dir).where(F.col("date").isNotNull() & F.col("seller_np").isNotNull())
    per = orders.groupBy("date", "seller_np").agg(F.coalesce(F.sum("no_key"), F.lit(0)).cast("bigint").alias("orders"))
    w = Window.partitionBy("date").orderBy(F.col("orders").desc(), F.col("seller_np"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("date", "rank", "seller_np", "orders")


def delivery_minutes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Per category: delivered rows with a duration, and approximate median and 90th percentile
    of creation-to-delivery minutes (bounded-memory sketches, rank error ``1 / accuracy``)."""
    rows = _orders(spark, data_dir).where(
        (F.col("network_order_status") == "Delivered") & F.col("min_diff").isNotNull()
    )
    q = F.percentile_approx("min_diff", [0.5, 0.9], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def multi_provider_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller app: orders split across two or more providers, their rows and zero-weight rows."""
    keys = ("seller_np", "network_order_id", "network_transaction_id")
    orders = _orders(spark, data_dir)
    for k in keys:
        orders = orders.where(F.col(k).isNotNull())
    per_order = orders.groupBy(*keys).agg(
        F.count_distinct("provider_id").alias("providers"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("no_key") == 0, 1)).alias("zero_rows"),
    )
    split = per_order.where(F.col("providers") >= 2)
    return split.groupBy("seller_np").agg(
        F.count(F.lit(1)).alias("split_orders"),
        F.sum("rows").cast("bigint").alias("split_rows"),
        F.sum("zero_rows").cast("bigint").alias("zero_weight_rows"),
    )


def order_status_fact_rows(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, as_of=None) -> DataFrame:
    """The status fact over ``order_history``."""
    return order_status_fact(_orders(spark, data_dir), since, as_of)
