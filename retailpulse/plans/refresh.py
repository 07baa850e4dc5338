"""Scheduled refresh: order load, logistics load and the six lookup refreshes for a day or range.

Each job runs on its own and reports an outcome row: a failing job does not stop the others,
and the table it would have replaced stays at its previous version.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from retailpulse.functions.times import validate_day, validate_range
from retailpulse.plans import lookups
from retailpulse.plans.logistics import backfill_logistics, shipment_table
from retailpulse.plans.order_loads import backfill_orders, order_table
from retailpulse.sources.feeds import (
    day_span,
    order_load_day,
    read_logistics_feed,
    read_order_feed,
    read_order_table,
    read_shipment_table,
    table_path,
)
from retailpulse.sources.grid import read_grid_table
from retailpulse.sources.tables import VersionedTable, new_run_folder

OUTCOME_SCHEMA = "job string, first_day date, last_day date, status string, rows bigint, seconds double, detail string"


def run_refresh(
    spark: SparkSession,
    order_feed: DataFrame,
    logistics_feed: DataFrame,
    grid: DataFrame,
    orders: VersionedTable,
    shipments: VersionedTable,
    lookup_tables: dict[str, VersionedTable],
    start,
    end,
    run_date,
) -> list[tuple]:
    """Run every job for the days ``start``..``end``; return one outcome tuple per job."""
    validate_range(start, end)
    s, e, run_date = validate_day(start), validate_day(end), validate_day(run_date)
    outcomes = []

    def attempt(job: str, fn):
        t = time.time()
        try:
            version, detail = fn()
            status = "loaded" if version is not None else "unchanged"
            outcomes.append((job, s, e, status, None, round(time.time() - t, 3), detail))
        except Exception as exc:
            outcomes.append((job, s, e, "failed", None, round(time.time() - t, 3), f"{type(exc).__name__}: {exc}"))

    # onto a stored table, only the date partitions the days change are rewritten
    def load_orders():
        base = orders.current()
        scoped = base is not None
        result, skipped, dates = backfill_orders(orders.read(base), order_feed, s, e, run_date, scoped=scoped)
        skipped_days = sorted(r[0].isoformat() for r in skipped.collect())
        if scoped:
            version = orders.write_partitions(result, dates, base=base, unless_newer=True)
        else:
            version = orders.write(result, base=base)
        return version, "skipped days: " + (", ".join(skipped_days) or "none")

    def load_logistics():
        base = shipments.current()
        if base is None:
            return shipments.write(backfill_logistics(shipments.read(), logistics_feed, s, e), base=base), ""
        result, dates = backfill_logistics(shipments.read(base), logistics_feed, s, e, scoped=True)
        return shipments.write_partitions(result, dates, base=base, unless_newer=True), ""

    attempt("order_load", load_orders)
    attempt("logistics_load", load_logistics)
    for spec in lookups.LOOKUPS:
        table = lookup_tables[spec.sheet]

        def refresh(spec=spec, table=table):
            version = lookups.refresh_lookup(grid, spec, table)
            return version, "" if version is not None else "sheet empty or unreadable; table kept"

        attempt(f"lookup_{spec.sheet}", refresh)
    return outcomes


def daily_refresh(
    spark: SparkSession, data_dir: str, start=None, end=None, run_date=None, root: str | None = None
) -> DataFrame:
    """Run the refresh over ``data_dir``'s feeds and report per-job outcomes with the row count of
    each resulting table.

    The tables are those below ``root``, as the last run left them; the stored orders and shipments
    of ``data_dir`` only start tables that do not exist yet.  Without ``root``, all start anew.

    Default: the order feed's latest load day, run on the day after it.
    """
    order_feed = read_order_feed(spark, table_path(data_dir, "order_feed"))
    if start is None or end is None:
        span = day_span(order_feed, order_load_day())
        if span is None:
            raise ValueError("the order feed has no load days")
        start = start or span[1]
        end = end or span[1]
    end_day = validate_range(start, end)[-1]
    run_date = validate_day(run_date) if run_date is not None else end_day + dt.timedelta(days=1)
    run = root or new_run_folder(spark, "daily_refresh")
    orders = order_table(spark, f"{run}/order_table", seed=read_order_table(spark, table_path(data_dir, "order_history")))
    shipments = shipment_table(
        spark, f"{run}/shipment_table", seed=read_shipment_table(spark, table_path(data_dir, "shipment_master"))
    )
    lookup_tables = {spec.sheet: VersionedTable(spark, f"{run}/{spec.sheet}", spec.schema) for spec in lookups.LOOKUPS}
    outcomes = run_refresh(
        spark,
        order_feed,
        read_logistics_feed(spark, table_path(data_dir, "logistics_feed")),
        read_grid_table(spark, table_path(data_dir, "sheet_grid")),
        orders,
        shipments,
        lookup_tables,
        start,
        end,
        run_date,
    )
    tables = {"order_load": orders, "logistics_load": shipments}
    tables.update({f"lookup_{spec.sheet}": lookup_tables[spec.sheet] for spec in lookups.LOOKUPS})
    report = []
    for job, s, e, status, _, secs, detail in outcomes:
        rows = tables[job].read().count() if status != "failed" else None
        report.append((job, s, e, status, rows, float(secs), detail))
    return spark.createDataFrame(report, OUTCOME_SCHEMA)
