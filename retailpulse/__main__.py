"""Command line: run one job over a folder of Parquet tables.

    python -m retailpulse JOB --data DIR [--day yyyy-MM-dd] [--start D --end D] [--tables DIR] [--as EMAIL] [--out PATH] [--show N]

``DIR`` holds the tables by name (``order_feed.parquet``, ``order_history.parquet``, ...).
Without ``--out`` the first ``--show`` rows are printed.  Load jobs keep their tables below
``--tables``, where each run goes on from the last one; without it, they start anew in a folder
under the session's ``spark.checkpoint.dir``.  With ``--as``, a report covers the order rows that the
address may see.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from retailpulse.plans import (
    catalog,
    facts,
    feed_reports,
    journeys,
    logistics,
    lookups,
    order_changes,
    order_cube,
    order_loads,
    order_states,
    orders,
    quarantine,
    refresh,
    reports,
)
from retailpulse.streaming import jobs as streaming_jobs

REPORTS = {
    "order-status-fact": facts.order_status_fact_rows,
    "status-summary": facts.daily_status_summary,
    "category-delivery-kpis": facts.category_delivery_kpis,
    "seller-scorecard": facts.seller_scorecard,
    "open-order-aging": facts.open_order_aging,
    "cancellation-by-reason": reports.cancellation_by_reason,
    "orders-by-delivery-state": reports.orders_by_delivery_state,
    "order-shipment-reconciliation": reports.order_shipment_reconciliation,
    "order-kpi-cube": order_cube.order_kpi_cube,
    "order-journey": journeys.order_journey,
}

JOBS = {
    **REPORTS,
    "order-level-day": orders.order_level_day,
    "load-orders-day": order_loads.load_orders_day,
    "order-backfill": order_loads.order_backfill,
    "order-load-stream": streaming_jobs.order_load_stream,
    "logistics-level-day": logistics.logistics_level_day,
    "load-logistics-day": logistics.load_logistics_day,
    "logistics-backfill": logistics.logistics_backfill,
    "logistics-load-stream": streaming_jobs.logistics_load_stream,
    "order-status-history": order_changes.order_status_history,
    "order-partition-changes": order_changes.order_partition_changes,
    "order-feed-quarantine": quarantine.order_feed_quarantine,
    "order-table-repair": order_loads.order_table_repair,
    "order-dashboard-extract": reports.order_dashboard_extract,
    "partial-day-drift": order_states.partial_day_drift,
    "kpi-restatements": order_states.kpi_restatements,
    "load-lookups": None,
    "measure-catalog": catalog.measure_catalog,
    "measure-column-usage": catalog.measure_column_usage,
    "order-feed-profile": feed_reports.order_feed_profile,
    "secured-status-report": reports.secured_status_report,
    "daily-refresh": refresh.daily_refresh,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="retailpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--day")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--tables", dest="root", help="folder of the tables that load jobs keep")
    parser.add_argument("--as", dest="email", help="limit a report to the order rows that this address may see")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.email and args.job not in REPORTS:
        parser.error(f"--as goes with {', '.join(sorted(REPORTS))}")

    spark = SparkSession.builder.appName(f"retailpulse-{args.job}").getOrCreate()
    if args.job == "load-lookups":
        for spec in lookups.LOOKUPS:
            df = lookups.load_lookup(spark, args.data, spec, args.root)
            print(spec.sheet, df.count(), "rows")
        return
    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("day", "start", "end", "root") if k in params and getattr(args, k)}
    if args.email:
        result = reports.run_as(args.email, fn, spark, args.data, **kwargs)
    else:
        result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
