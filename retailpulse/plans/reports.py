"""Reports joining the stored order table, the feeds and the lookup tables.

Order rows are first counted per join value, so only one small row per value meets the lookup
or the other feed; the planner broadcasts that side when its measured size allows and falls
back to a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.times import validate_day
from retailpulse.plans.facts import DEFAULT_SINCE, recent_orders
from retailpulse.functions.text import clean_pincode, trim_whitespace
from retailpulse.plans.lookups import (
    BUYER_ACCESS,
    BUYER_MASTER,
    CANCELLATION_CODES,
    PINCODE,
    SELLER_ACCESS,
    SELLER_MASTER,
    LookupSpec,
    lookup_by,
    lookup_rows,
)
from retailpulse.schemas import ORDER_TABLE_COLUMNS
from retailpulse.sources.feeds import (
    order_rows_limited,
    read_logistics_feed,
    read_order_feed,
    read_order_table,
    table_path,
)
from retailpulse.sources.grid import read_grid_table
from retailpulse.sources.tables import VersionedTable, new_run_folder, query_tables


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_table(spark, table_path(data_dir, "order_history"))


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_grid_table(spark, table_path(data_dir, "sheet_grid"))


def _weight_sum(cond: Column | None = None) -> Column:
    w = F.col("no_key") if cond is None else F.when(cond, F.col("no_key"))
    return F.coalesce(F.sum(w), F.lit(0)).cast("bigint")


def _with_lookup(
    counted: DataFrame, on: str, spark: SparkSession, data_dir: str, spec: LookupSpec, key: str, take
) -> DataFrame:
    """Attach lookup columns ``take`` to ``counted`` by ``on = key`` (first sheet row per key)."""
    lk = lookup_by(_grid(spark, data_dir), spec, key).select(F.col(key).alias("_lookup_key"), *take)
    return counted.join(lk, counted[on] == lk["_lookup_key"], "left").drop("_lookup_key")


def orders_by_delivery_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, deliveries and on-time deliveries per delivery state and tier."""
    per_pin = _orders(spark, data_dir).groupBy("delivery_pincode").agg(
        _weight_sum().alias("orders"),
        _weight_sum(F.col("network_order_status") == "Delivered").alias("delivered"),
        _weight_sum(F.col("on_time_del") == 1).alias("on_time"),
    )
    joined = _with_lookup(per_pin, "delivery_pincode", spark, data_dir, PINCODE, "pincode", ["statename", "tier"])
    return joined.groupBy("statename", "tier").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("on_time").cast("bigint").alias("on_time"),
    )


def _cancelled_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    cancelled = _orders(spark, data_dir).where(F.col("network_order_status") == "Cancelled")
    return cancelled.groupBy("cancellation_code").agg(_weight_sum().alias("orders"), F.count(F.lit(1)).alias("rows"))


def cancellation_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders and rows per cancellation code, with the code's reason."""
    joined = _with_lookup(
        _cancelled_per_code(spark, data_dir), "cancellation_code", spark, data_dir, CANCELLATION_CODES, "code",
        ["reason_for_cancellation"],
    )
    return joined.select("cancellation_code", "reason_for_cancellation", "orders", F.col("rows").cast("bigint").alias("rows"))


def cancellation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders per attributed party, and those that trigger a return to origin."""
    joined = _with_lookup(
        _cancelled_per_code(spark, data_dir), "cancellation_code", spark, data_dir, CANCELLATION_CODES, "code",
        ["attributed_to", "is_triggers_rto"],
    )
    rto = F.lower(trim_whitespace("is_triggers_rto")) == "yes"
    return joined.groupBy("attributed_to").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.when(rto, F.col("orders"))), F.lit(0)).cast("bigint").alias("rto_orders"),
    )


def orders_by_seller_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and seller apps per seller-app mask of the seller master."""
    per_seller = _orders(spark, data_dir).groupBy("seller_np").agg(_weight_sum().alias("orders"))
    joined = _with_lookup(per_seller, "seller_np", spark, data_dir, SELLER_MASTER, "seller_np_name", ["snp_mask"])
    return joined.groupBy("snp_mask").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.count_distinct("seller_np").alias("sellers")
    )


def access_grants(grid: DataFrame, spec: LookupSpec, app_column: str) -> DataFrame:
    """Distinct (email_address, app) grants: address trimmed and lower-cased, both present."""
    rows = lookup_rows(grid, spec).select(
        F.lower(trim_whitespace("email_address")).alias("email_address"), F.col(app_column).alias("app")
    )
    return rows.where(
        F.col("email_address").isNotNull() & (F.col("email_address") != "") & F.col("app").isNotNull() & (F.col("app") != "")
    ).distinct()


def run_as(email: str, report: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **arguments) -> DataFrame:
    """``report(spark, data_dir, ...)`` over the order rows that an e-mail address may see: those of the
    seller apps and of the buyer apps granted to it.  An address without grants sees none.

    Any report on stored orders can be run this way; jobs that write tables must not be.
    """
    grid = _grid(spark, data_dir)

    def visible(orders: DataFrame) -> DataFrame:
        for spec, column, app in ((SELLER_ACCESS, "bppid", "seller_np"), (BUYER_ACCESS, "bapid", "buyer_np")):
            grants = access_grants(grid, spec, column).where(F.col("email_address") == email.strip().lower())
            orders = orders.join(grants.select(F.col("app").alias(app), F.lit(True).alias(f"_{app}")), app, "left")
        seen = orders.where("_seller_np OR _buyer_np")
        return seen.select(*ORDER_TABLE_COLUMNS)

    with order_rows_limited(visible):
        return report(spark, data_dir, **arguments)


def _visible_orders(spark: SparkSession, data_dir: str, spec: LookupSpec, app_lookup_column: str, app_column: str) -> DataFrame:
    grants = access_grants(_grid(spark, data_dir), spec, app_lookup_column)
    per_app = _orders(spark, data_dir).groupBy(app_column).agg(F.count(F.lit(1)).alias("rows"), _weight_sum().alias("orders"))
    joined = grants.join(per_app, grants["app"] == per_app[app_column], "left")
    return joined.groupBy("email_address").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("visible_rows"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("visible_orders"),
    )


def seller_visible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per e-mail address: order rows and orders of the seller apps it may see."""
    return _visible_orders(spark, data_dir, SELLER_ACCESS, "bppid", "seller_np")


def buyer_visible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per e-mail address: order rows and orders of the buyer apps it may see."""
    return _visible_orders(spark, data_dir, BUYER_ACCESS, "bapid", "buyer_np")


def secured_status_report(
    spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, email: str | None = None
) -> DataFrame:
    """Daily order status counts per category as each e-mail address may read them.

    An address sees the rows of the seller apps and of the buyer apps granted to it, each row once.
    Orders are summed per pair of apps before they meet the grants.  ``email`` limits the report to
    one address.
    """
    weight = F.coalesce("no_key", F.lit(0))
    status = F.col("network_order_status")
    in_time = (status == "Delivered") & (F.col("updated_at") <= F.col("promised_time"))
    sums = {
        "confirmed": weight,
        "delivered": F.when(status == "Delivered", weight),
        "cancelled": F.when(status == "Cancelled", weight),
        "in_process": F.when(status == "In Process", weight),
        "delivered_on_time": F.when(in_time, weight),
    }
    recent = _orders(spark, data_dir).where(F.col("date") >= F.lit(since))
    per_pair = recent.groupBy("seller_np", "buyer_np", "date", "category").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in sums.items()]
    )
    grid = _grid(spark, data_dir)
    seen = []
    for spec, column, app in ((SELLER_ACCESS, "bppid", "seller_np"), (BUYER_ACCESS, "bapid", "buyer_np")):
        grants = access_grants(grid, spec, column).withColumnRenamed("app", app)
        if email is not None:
            grants = grants.where(F.col("email_address") == email.strip().lower())
        seen.append(per_pair.join(grants, app).select("email_address", *per_pair.columns))
    visible = seen[0].union(seen[1]).distinct()
    return visible.groupBy("email_address", "date", "category").agg(*[F.sum(n).alias(n) for n in sums])


def seller_orders_between(
    spark: SparkSession, data_dir: str, seller: str | None = None, first_day=DEFAULT_SINCE, last_day=None
) -> DataFrame:
    """One seller app's stored orders in a range of dates, by a query with named parameters.

    Default: the seller app with the most rows, up to the latest date.
    """
    orders = _orders(spark, data_dir)
    if seller is None:
        counts = orders.where("seller_np IS NOT NULL").groupBy("seller_np").count()
        top = counts.orderBy(F.desc("count"), "seller_np").first()
        seller = top.seller_np if top else ""
    if last_day is None:
        last_day = orders.agg(F.max("date")).first()[0] or first_day
    sql = "SELECT * FROM {orders} WHERE seller_np = :seller AND date BETWEEN :first_day AND :last_day"
    params = {"seller": seller, "first_day": validate_day(first_day), "last_day": validate_day(last_day)}
    return query_tables(spark, sql, params, orders=orders)


def unmapped_pincodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed delivery pincodes of the order feed that the pincode lookup does not know."""
    feed = read_order_feed(spark, table_path(data_dir, "order_feed"))
    pins = feed.select(clean_pincode("delivery_pincode", fold_case=True).alias("delivery_pincode")).where(
        F.col("delivery_pincode") != "Undefined"
    )
    counted = pins.groupBy("delivery_pincode").agg(F.count(F.lit(1)).alias("rows"))
    known = lookup_rows(_grid(spark, data_dir), PINCODE).select(F.col("pincode").alias("delivery_pincode")).where(
        F.col("delivery_pincode").isNotNull()
    )
    return counted.join(known.distinct(), "delivery_pincode", "left_anti")


def unmapped_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller apps of the order feed missing from the seller master."""
    feed = read_order_feed(spark, table_path(data_dir, "order_feed")).where(F.col("seller_np_name").isNotNull())
    counted = feed.groupBy("seller_np_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("network_order_id").alias("orders")
    )
    known = lookup_rows(_grid(spark, data_dir), SELLER_MASTER).select("seller_np_name").where(
        F.col("seller_np_name").isNotNull()
    )
    return counted.join(known.distinct(), "seller_np_name", "left_anti")


# ------------------------------------------------------------ orders against shipments


def _shipment_states(logistics: DataFrame) -> DataFrame:
    """Per lower-cased retail order id: 'delivered', 'cancelled' or 'open'."""
    rows = logistics.where(F.col("network_retail_order_id").isNotNull()).select(
        F.lower("network_retail_order_id").alias("order_key"), "latest_order_status"
    )
    per = rows.groupBy("order_key").agg(
        F.max(F.when(F.col("latest_order_status") == "Completed", 1).otherwise(0)).alias("done"),
        F.max(F.when(F.col("latest_order_status") == "Cancelled", 1).otherwise(0)).alias("cancelled"),
    )
    state = F.when(F.col("done") == 1, "delivered").when(F.col("cancelled") == 1, "cancelled").otherwise("open")
    return per.select("order_key", state.alias("shipment_state"))


def order_shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (latest stored status, shipment state in the logistics feed)."""
    orders = _orders(spark, data_dir).where(F.col("network_order_id").isNotNull())
    latest = orders.groupBy(F.lower("network_order_id").alias("order_key")).agg(
        F.max(
            F.struct(
                F.col("updated_at").isNotNull().alias("has_time"),
                F.col("updated_at"),
                F.col("network_order_status").isNotNull().alias("has_status"),
                F.col("network_order_status"),
            )
        ).alias("last")
    )
    logistics = read_logistics_feed(spark, table_path(data_dir, "logistics_feed"))
    joined = latest.join(_shipment_states(logistics), "order_key", "left")
    return joined.groupBy(
        F.col("last.network_order_status").alias("order_status"),
        F.coalesce(F.col("shipment_state"), F.lit("none")).alias("shipment_state"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def orders_without_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller app: delivered stored orders that no logistics feed row refers to."""
    delivered = _orders(spark, data_dir).where(
        (F.col("network_order_status") == "Delivered") & F.col("network_order_id").isNotNull()
    ).withColumn("order_key", F.lower("network_order_id"))
    logistics = read_logistics_feed(spark, table_path(data_dir, "logistics_feed"))
    referenced = logistics.where(F.col("network_retail_order_id").isNotNull()).select(
        F.lower("network_retail_order_id").alias("order_key")
    ).distinct()
    missing = delivered.join(referenced, "order_key", "left_anti")
    return missing.groupBy("seller_np").agg(
        F.count_distinct("order_key").alias("orders"), F.count(F.lit(1)).alias("rows")
    )


def shipments_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logistics provider: shipments whose retail order id is missing or unknown to the order
    feed, and those with no retail id at all."""
    ids = ("bpp_id", "order_id", "transaction_id")
    logistics = read_logistics_feed(spark, table_path(data_dir, "logistics_feed"))
    for k in ids:
        logistics = logistics.where(F.col(k).isNotNull())
    feed = read_order_feed(spark, table_path(data_dir, "order_feed"))
    known = feed.where(F.col("network_order_id").isNotNull()).select(F.lower("network_order_id").alias("order_key")).distinct()
    refs = logistics.where(F.col("network_retail_order_id").isNotNull()).select(
        *ids, F.lower("network_retail_order_id").alias("order_key")
    )
    matched = refs.join(known, "order_key", "left_semi").select(*ids).distinct()
    shipments = logistics.groupBy(*ids).agg(
        F.min(F.col("network_retail_order_id").isNull().cast("int")).alias("no_ref")
    )
    orphaned = shipments.join(matched, list(ids), "left_anti")
    return orphaned.groupBy("bpp_id").agg(
        F.count(F.lit(1)).alias("orphaned"), F.count(F.when(F.col("no_ref") == 1, 1)).alias("no_retail_id")
    )


# What the dashboard table takes from the lookups: the order column, the lookup and its key, and the
# lookup columns by their names in the dashboard table.
DASHBOARD_LOOKUPS = (
    ("seller_np", SELLER_MASTER, "seller_np_name", {"snp_mask": "snp_mask"}),
    ("buyer_np", BUYER_MASTER, "buyer_np_name", {"bnp_mask": "bnp_mask"}),
    ("seller_pincode", PINCODE, "pincode", {"seller_state": "statename"}),
    ("delivery_pincode", PINCODE, "pincode", {"delivery_state": "statename", "delivery_tier": "tier", "delivery_zone": "zones"}),
    (
        "cancellation_code",
        CANCELLATION_CODES,
        "code",
        {"reason_for_cancellation": "reason_for_cancellation", "attributed_to": "attributed_to"},
    ),
)


def order_dashboard_extract(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """The wide order table that dashboards read: recent orders with masked app names, places and
    cancellation reasons.

    It is kept below ``root`` (default: a new folder), where each run replaces it as a whole.  Order rows
    are neither added nor lost; what a lookup does not know is NULL.
    """
    orders = recent_orders(_orders(spark, data_dir), since)
    for column, spec, key, taken in DASHBOARD_LOOKUPS:
        orders = _with_lookup(orders, column, spark, data_dir, spec, key, [F.col(c).alias(name) for name, c in taken.items()])
    orders = orders.drop("network_transaction_id", "modified_date")
    folder = f"{root or new_run_folder(spark, 'order_dashboard')}/order_dashboard"
    table = VersionedTable(spark, folder, orders.schema, partition_by=("date",))
    return table.read(table.write(orders))
