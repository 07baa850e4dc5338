"""What loading many days does to the order table, worked out in one plan instead of day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.functions.times import validate_range
from retailpulse.operators.merge import order_upsert_key
from retailpulse.plans.orders import LOAD_DAY, order_level_days
from retailpulse.sources.feeds import day_span, order_load_day, read_order_feed, read_order_table, table_path
from retailpulse.sources.tables import materialize


def status_periods(stage: DataFrame) -> DataFrame:
    """The statuses that each order row has had, with the load days between which each was valid.

    ``stage`` has the order rows of many load days.  Successive days with one status are one period; a
    day without the row changes nothing.  The last period has no end.
    """
    latest = F.struct(F.col("updated_at").isNotNull(), "updated_at", F.col("network_order_status").alias("status"))
    daily = stage.select(order_upsert_key().alias("order_key"), LOAD_DAY, latest.alias("latest")).where("order_key IS NOT NULL")
    daily = daily.groupBy("order_key", LOAD_DAY).agg(F.max("latest").status.alias("status"))
    days = Window.partitionBy("order_key").orderBy(LOAD_DAY)
    starts = F.lag(LOAD_DAY).over(days).isNull() | ~F.lag("status").over(days).eqNullSafe(F.col("status"))
    runs = daily.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(days))
    periods = runs.groupBy("order_key", "run").agg(
        F.first("status").alias("status"), F.min(LOAD_DAY).alias("valid_from"), F.count("*").alias("load_days")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("order_key").orderBy("run"))
    return periods.select("order_key", "status", "valid_from", valid_to.alias("valid_to"), "load_days")


def _days(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The order rows of every load day of a range (default: all days of the feed)."""
    feed = read_order_feed(spark, table_path(data_dir, "order_feed"))
    if start is None or end is None:
        first, last = day_span(feed, order_load_day()) or ("2000-01-01", "2000-01-01")
        start, end = start or first, end or last
    validate_range(start, end)
    return order_level_days(feed, start, end)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status that an order row has had over the whole feed, where the order table keeps the last."""
    return status_periods(_days(spark, data_dir))


def partition_changes(orders: DataFrame, stage: DataFrame) -> DataFrame:
    """The date partitions that each load day of ``stage`` rewrites when all are upserted into ``orders`` in
    turn, with the rows that each partition holds before and after.

    A key's rows lie where the last accepted day put them, or where ``orders`` has them; so each day's
    effect follows from the day before it that holds the key, and a partition's size from the sum of
    earlier effects.  A day that repeats a key is refused and changes nothing.
    """
    staged = materialize(stage.select(LOAD_DAY, order_upsert_key().alias("key"), "date"))
    stored = orders.select(order_upsert_key().alias("key"), "date").groupBy("key", "date").agg(F.count("*").alias("n"))
    stored = materialize(stored)
    refused = staged.where("key IS NOT NULL").groupBy(LOAD_DAY, "key").count().where("count > 1")
    refused = refused.select(LOAD_DAY, F.lit(True).alias("refused")).distinct()
    staged = staged.join(refused, LOAD_DAY, "left").withColumn("refused", F.coalesce("refused", F.lit(False)))

    # the date that the last accepted day before this one gave the key's rows
    earlier = Window.partitionBy("key").orderBy(F.unix_date(LOAD_DAY)).rangeBetween(Window.unboundedPreceding, -1)
    placed = F.when(~F.col("refused"), F.struct("date"))
    keyed = staged.where("key IS NOT NULL").withColumn("last", F.last(placed, ignorenulls=True).over(earlier))
    held = stored.where("key IS NOT NULL").groupBy("key").agg(F.sum("n").alias("rows"), F.collect_list(F.struct("date", "n")).alias("at"))
    keyed = keyed.join(held, "key", "left").withColumn("rows", F.coalesce("rows", F.lit(1)))
    moved = F.array(F.struct(F.col("last.date").alias("date"), F.col("rows").alias("n")))
    leaves = F.when(F.col("last").isNotNull(), moved).otherwise(F.coalesce("at", F.array().cast("array<struct<date: date, n: bigint>>")))
    arrives = F.array(F.struct("date", F.col("rows").alias("n")))
    effects = keyed.select(
        LOAD_DAY, "refused", F.inline(F.concat(F.transform(leaves, lambda x: F.struct(x.date.alias("date"), (-x.n).alias("n"))), arrives))
    )
    effects = effects.unionByName(staged.where("key IS NULL").select(LOAD_DAY, "refused", "date", F.lit(1).cast("bigint").alias("n")))
    changes = effects.groupBy(LOAD_DAY, "refused", "date").agg(F.sum("n").alias("change"))

    sizes = stored.groupBy("date").agg(F.sum("n").alias("stored"))
    before = Window.partitionBy("date").orderBy(LOAD_DAY).rowsBetween(Window.unboundedPreceding, -1)
    grown = F.coalesce(F.sum(F.when(~F.col("refused"), F.col("change"))).over(before), F.lit(0))
    changes = changes.withColumn("grown", grown).withColumnRenamed("date", "partition_date")
    changes = changes.join(sizes, changes.partition_date.eqNullSafe(sizes.date), "left")
    rows_before = F.coalesce("stored", F.lit(0)) + F.col("grown")
    return changes.select(
        LOAD_DAY,
        "partition_date",
        "refused",
        rows_before.alias("rows_before"),
        F.when(~F.col("refused"), rows_before + F.col("change")).alias("rows_after"),
    )


def order_partition_changes(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The date partitions that each load day rewrites in the stored order table (default: all days of
    the feed)."""
    orders = read_order_table(spark, table_path(data_dir, "order_history"))
    return partition_changes(orders, _days(spark, data_dir, start, end))
