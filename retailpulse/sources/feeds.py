"""Scans of the raw feeds and of the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.times import parse_day, parse_feed_time, validate_day
from retailpulse.schemas import (
    LOGISTICS_FEED_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDER_TABLE_SCHEMA,
    SHIPMENT_TABLE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw order feed, its 27 text columns selected by name."""
    return spark.read.schema(ORDER_FEED_SCHEMA).parquet(path)


def read_logistics_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw logistics feed, its 36 columns selected by name."""
    return spark.read.schema(LOGISTICS_FEED_SCHEMA).parquet(path)


_order_policy: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar("order_policy", default=None)


@contextmanager
def order_rows_limited(policy: Callable[[DataFrame], DataFrame]) -> Iterator[None]:
    """Everything that reads the stored order table in this block gets ``policy(orders)`` instead of all rows."""
    token = _order_policy.set(policy)
    try:
        yield
    finally:
        _order_policy.reset(token)


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored order table, or the part of it that :func:`order_rows_limited` lets through."""
    orders, policy = spark.read.schema(ORDER_TABLE_SCHEMA).parquet(path), _order_policy.get()
    return policy(orders) if policy else orders


def read_shipment_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHIPMENT_TABLE_SCHEMA).parquet(path)


def order_load_day(col: str = "row_updated_at"):
    """Load day of an order feed row: the date of its parsed change time."""
    return F.to_date(parse_feed_time(col))


def logistics_load_day(col: str = "row_updated_at"):
    """Load day of a logistics feed row: its change time's first 10 characters as a date."""
    return parse_day(F.substring(col, 1, 10))


def order_rows_changed_on(feed: DataFrame, day, col: str = "row_updated_at") -> DataFrame:
    """Order feed rows last changed on ``day``.

    The text range ``[day, next day)`` reaches the Parquet scan as a pushed filter; the exact
    test on the parsed time then drops anything malformed inside the range.
    """
    d = validate_day(day)
    nxt = d + dt.timedelta(days=1)
    return feed.where((F.col(col) >= d.isoformat()) & (F.col(col) < nxt.isoformat())).where(
        order_load_day(col) == F.lit(d)
    )


def order_rows_changed_between(feed: DataFrame, start, end, col: str = "row_updated_at") -> DataFrame:
    """Order feed rows last changed on any day from ``start`` to ``end`` inclusive."""
    s, e = validate_day(start), validate_day(end)
    nxt = e + dt.timedelta(days=1)
    day = order_load_day(col)
    return feed.where((F.col(col) >= s.isoformat()) & (F.col(col) < nxt.isoformat())).where(
        (day >= F.lit(s)) & (day <= F.lit(e))
    )


def logistics_rows_changed_on(feed: DataFrame, day, col: str = "row_updated_at") -> DataFrame:
    """Logistics feed rows whose change time starts with ``day``."""
    d = validate_day(day)
    return feed.where(F.col(col).startswith(d.isoformat()))


def logistics_rows_changed_between(feed: DataFrame, start, end, col: str = "row_updated_at") -> DataFrame:
    s, e = validate_day(start), validate_day(end)
    nxt = e + dt.timedelta(days=1)
    day = logistics_load_day(col)
    return feed.where((F.col(col) >= s.isoformat()) & (F.col(col) < nxt.isoformat())).where(
        (day >= F.lit(s)) & (day <= F.lit(e))
    )


def busiest_day(feed: DataFrame, day_col) -> dt.date | None:
    """The load day with the most feed rows (earliest on ties); None for an empty feed.

    One small aggregate: only the winning day reaches the driver.
    """
    row = (
        feed.select(day_col.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("d")
        .count()
        .orderBy(F.col("count").desc(), F.col("d"))
        .limit(1)
        .collect()
    )
    return row[0]["d"] if row else None


def day_span(feed: DataFrame, day_col) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest load day present in the feed."""
    row = feed.select(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).collect()[0]
    return (row["lo"], row["hi"]) if row["lo"] is not None else None
