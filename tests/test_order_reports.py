"""The figure cube, order journeys, the dashboard table, the repaired order table and column usage."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from retailpulse.plans.journeys import journeys
from retailpulse.plans.order_cube import figures_by_level
from retailpulse.plans.reports import order_dashboard_extract
from retailpulse.schemas import ORDER_TABLE_SCHEMA
from retailpulse.sources.feeds import read_order_table, table_path
from tests.conftest import rows_of
from tests.helpers import logistics_feed


def stored_orders(spark, rows: list[dict]):
    names = ORDER_TABLE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ORDER_TABLE_SCHEMA)


def test_every_level_equals_its_own_query(spark, sf_small):
    orders = read_order_table(spark, table_path(sf_small, "order_history")).withColumn(
        "category", F.when(F.col("category") != "Grocery", F.col("category"))
    )
    names = ("category", "seller_np")
    cube = figures_by_level(orders, names).cache()
    delivered = F.col("network_order_status") == "Delivered"
    for size in range(len(names) + 1):
        for level in itertools.combinations(names, size):
            own = orders.groupBy(*level).agg(
                F.sum(F.coalesce("no_key", F.lit(0))),
                F.coalesce(F.sum(F.when(delivered, F.col("no_key"))), F.lit(0)),
                F.avg(F.when(delivered, F.col("tat_time"))),
                F.count_distinct("buyer_np"),
            )
            found = cube.where(F.col("level") == ",".join(level))
            found = found.select(*level, "confirmed", "delivered", "avg_tat_mins", "distinct_buyers")
            assert rows_of(found) == rows_of(own)
    cube.unpersist()


def test_distinct_buyers_stay_within_five_percent(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("buyer "), F.col("id") % 20_000).alias("buyer_np"),
        (F.col("id") % 7).cast("string").alias("category"),
        F.lit(1).alias("no_key"),
        F.lit("Delivered").alias("network_order_status"),
        F.lit(1.0).alias("tat_time"),
    )
    total = figures_by_level(rows, ["category"]).where("level = ''").collect()[0]
    assert total.confirmed == 60_000 and abs(total.distinct_buyers - 20_000) < 1_000


def test_empty_text_is_a_buyer_and_null_is_not(spark):
    rows = stored_orders(spark, [{"buyer_np": ""}, {"buyer_np": None}, {"buyer_np": "b"}])
    assert {r.distinct_buyers for r in figures_by_level(rows, ["category"]).collect()} == {2}


def test_journey_names_the_earliest_of_the_longest_legs(spark):
    at = lambda hour: dt.datetime(2025, 9, 1, hour)
    text = lambda hour: f"2025-09-01T{hour:02d}:00:00"
    orders = stored_orders(
        spark,
        [
            {"network_order_id": "A", "created_at": at(9), "ready_to_ship": at(9), "promised_time": at(13)},
            {"network_order_id": "a", "created_at": at(8), "ready_to_ship": at(10), "promised_time": at(12)},
            {"network_order_id": "b", "created_at": at(8)},
            {"network_order_id": "c", "created_at": at(8), "ready_to_ship": at(7)},
            {"network_order_id": "unshipped", "created_at": at(8)},
            {"network_order_id": ""},
            {"network_order_id": None},
        ],
    )
    shipments = logistics_feed(
        spark,
        [
            # the best known time of each row counts, then the latest row
            {"network_retail_order_id": "a", "f_order_picked_up_date": text(12), "o_completed_on_date": text(14)},
            {
                "network_retail_order_id": "A",
                "f_order_picked_up_date_from_fulfillment": text(11),
                "f_order_picked_up_date": text(23),
                "f_at_delivery_from_date": "soon",
            },
            {"network_retail_order_id": "a", "o_completed_on_date": text(20), "on_confirm_sync_response": "nack"},
            {"network_retail_order_id": "b"},
            {"network_retail_order_id": "c"},
            {"network_retail_order_id": ""},
            {"network_retail_order_id": None},
        ],
    )
    found = {r.network_order_id: r for r in journeys(orders, shipments).collect()}
    assert set(found) == {"a", "b", "c"}
    a = found["a"]
    assert (a.created_at, a.packed_at, a.picked_at, a.delivered_at) == (at(8), at(10), at(12), at(14))
    assert (a.preparation_minutes, a.pickup_minutes, a.transit_minutes, a.late_minutes) == (120, 120, 120, 60)
    assert a.longest_leg == "preparation"
    assert found["b"].longest_leg is None
    assert (found["c"].preparation_minutes, found["c"].longest_leg) == (-60, "preparation")


def test_dashboard_table_keeps_every_recent_order_row(spark, sf_small, tmp_path):
    extract = order_dashboard_extract(spark, sf_small, root=str(tmp_path))
    orders = read_order_table(spark, table_path(sf_small, "order_history")).where("date >= '2025-08-01'")
    copied = [c for c in orders.columns if c in extract.columns]
    assert rows_of(extract.select(copied)) == rows_of(orders.select(copied))
    grid = spark.read.parquet(table_path(sf_small, "sheet_grid")).where("sheet = 'pincode' AND row_no > 0").collect()
    state = {}
    for row in sorted(grid, key=lambda r: r.row_no):
        if len(row.cells) > 0:
            state.setdefault(row.cells[0], row.cells)
    header = spark.read.parquet(table_path(sf_small, "sheet_grid")).where("sheet = 'pincode' AND row_no = 0").collect()[0]
    place = [c.strip().lower().replace(" ", "") for c in header.cells].index("statename")
    for row in extract.select("delivery_pincode", "delivery_state").distinct().collect():
        cells = state.get(row.delivery_pincode, [])
        assert row.delivery_state == (cells[place] if place < len(cells) else None)
