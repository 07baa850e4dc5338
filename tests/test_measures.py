"""Fact measures on hand-made order rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retailpulse.plans.facts import order_status_fact
from retailpulse.schemas import ORDER_TABLE_SCHEMA

T0 = dt.datetime(2025, 8, 10, 12, 0)


def order_row(**kw):
    base = {f.name: None for f in ORDER_TABLE_SCHEMA.fields}
    base.update(
        seller_np="s.example", buyer_np="b.example", network_order_id="o1", provider_id="p1",
        created_at=T0 - dt.timedelta(hours=2), date=dt.date(2025, 8, 10), promised_time=T0,
        network_order_status="Delivered", no_key=1, category="Grocery",
    )
    base.update(kw)
    return tuple(base[f.name] for f in ORDER_TABLE_SCHEMA.fields)


def fact(spark, *rows):
    return order_status_fact(spark.createDataFrame(list(rows), ORDER_TABLE_SCHEMA), "2025-08-01", T0)


def test_early_delivery(spark):
    r = fact(spark, order_row(updated_at=T0 - dt.timedelta(seconds=60), tat_dif=-60.0, on_time_del=1.0)).collect()[0]
    assert r["DBO"] == 1 and r["Delivered with TAT"] == 0 and r["Tat breach"] == -60.0
    assert r["On time deliveries"] == 1.0 and r["Delivered beyond TAT"] == 0


def test_age_buckets_count_rows_except_same_day(spark):
    r0 = fact(spark, order_row(no_key=0, day_diff=0.0)).collect()[0]
    r1 = fact(spark, order_row(no_key=0, day_diff=1.0)).collect()[0]
    assert r0["Same Day"] == 0 and r1["Next Day"] == 1


def test_late_second_buckets(spark):
    r300 = fact(spark, order_row(tat_dif=300.0)).collect()[0]
    r301 = fact(spark, order_row(tat_dif=301.0)).collect()[0]
    assert r300["TAT < 5 mins"] == 1 and r300["TAT 5-15 mins"] == 0
    assert r301["TAT 5-15 mins"] == 1 and r301["TAT < 5 mins"] == 0


def test_cutoff_and_breach_of_open_orders(spark):
    out = fact(
        spark,
        order_row(network_order_status="In Process", promised_time=T0 - dt.timedelta(hours=3)),
        order_row(network_order_id="old", date=dt.date(2025, 7, 31)),
    ).collect()
    assert len(out) == 1
    assert out[0]["Breach (hrs)"] == 3.0 and out[0]["Confirmed"] == 1 and out[0]["In Process"] == 1


def test_late_buckets_add_up(spark, sf_small):
    from retailpulse.plans.facts import order_status_fact_rows

    f = order_status_fact_rows(spark, sf_small)
    names = ["TAT < 5 mins", "TAT 5-15 mins", "TAT 15-30 mins", "TAT 30-60 mins", "TAT > 60 mins"]
    total = f.select(*[F.sum(F.col(f"`{n}`")).alias(n) for n in names], F.sum("`Delivered beyond TAT`").alias("beyond")).collect()[0]
    assert sum(total[n] for n in names) == total["beyond"]
    assert len(f.columns) == 66
