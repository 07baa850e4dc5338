"""Histories, partition changes and quarantined rows against walks over the days, on rows made up for the
tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from retailpulse.plans.order_changes import partition_changes, status_periods
from retailpulse.plans.quarantine import split_feed
from retailpulse.schemas import ORDER_STAGE_SCHEMA, ORDER_TABLE_SCHEMA
from tests.helpers import item, order_feed

FIRST = dt.date(2025, 9, 1)


def order_rows(seed: int, n: int, days: int) -> list[dict]:
    """Rows of few orders whose dates, statuses and times change, some without a key."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append(
            {
                "load_day": FIRST + dt.timedelta(draw.randrange(days)),
                "seller_np": draw.choice(["s", "S", "t"]),
                "network_order_id": draw.choice(["1", "2", "3", "4", "5", "6"]),
                "provider_id": draw.choice(["p", "q", "p", None]),
                "network_transaction_id": "x",
                "date": draw.choice([None, FIRST, FIRST + dt.timedelta(1), FIRST + dt.timedelta(2)]),
                "updated_at": draw.choice([None, dt.datetime(2025, 9, 1, draw.randrange(4))]),
                "network_order_status": draw.choice(["Delivered", "In Process", "Cancelled"]),
            }
        )
    return rows


def frame(spark, rows: list[dict], schema, day: bool = False):
    names = [f.name for f in schema.fields]
    ddl = ", ".join([*["load_day date"] * day, *[f"{f.name} {f.dataType.simpleString()}" for f in schema.fields]])
    return spark.createDataFrame([tuple(r.get(c) for c in [*["load_day"] * day, *names]) for r in rows], ddl)


def key_of(row) -> str | None:
    parts = [row[c] for c in ("seller_np", "network_order_id", "provider_id", "network_transaction_id")]
    return None if None in parts else "".join(parts).lower()


def test_status_periods_follow_the_days(spark):
    rows = order_rows(1, 160, 12)
    expected = {}
    for day in sorted({r["load_day"] for r in rows}):
        today = {}
        for row in (r for r in rows if r["load_day"] == day and key_of(r)):
            rank = (row["updated_at"] is not None, row["updated_at"] or dt.datetime.min, row["network_order_status"])
            today[key_of(row)] = max(today.get(key_of(row), rank), rank)
        for key, (_, _, status) in today.items():
            periods = expected.setdefault(key, [])
            if periods and periods[-1][0] == status:
                periods[-1][3] += 1
            else:
                if periods:
                    periods[-1][2] = day
                periods.append([status, day, None, 1])
    found = status_periods(frame(spark, rows, ORDER_STAGE_SCHEMA, day=True)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((k, *p)) for k, ps in expected.items() for p in ps)


def test_partition_changes_without_rows(spark):
    nothing = frame(spark, [], ORDER_STAGE_SCHEMA, day=True)
    assert partition_changes(frame(spark, [], ORDER_TABLE_SCHEMA), nothing).count() == 0
    assert status_periods(nothing).count() == 0


@pytest.mark.parametrize(
    ("changes", "reasons"),
    [
        ({}, None),
        ({"o_completed_at": None, "on_confirm_sync_response": None}, None),
        ({"row_updated_at": None}, "no change time"),
        ({"row_updated_at": "2025-02-30T10:00:00"}, "no change time"),
        ({"row_updated_at": "2025-02-20T10:00:00\n"}, "no change time"),
        ({"network_order_id": None, "network_transaction_id": None}, "no order id, no transaction id"),
        ({"on_confirm_sync_response": "nack"}, "rejected"),
        ({"on_confirm_error_code": ""}, "rejected"),
        ({"o_cancelled_at": ""}, "malformed time"),
        ({"f_packed_at": "2025-09-24 10:00:00", "on_confirm_error_code": "1"}, "rejected, malformed time"),
        ({"f_packed_at": "2025-09-24T24:00:00"}, "malformed time"),
    ],
)
def test_reasons(spark, tmp_path, changes, reasons):
    feed = order_feed(spark, [item(**changes), item(**changes)])
    accepted, quarantined = split_feed(feed, f"{tmp_path}/parts")
    assert [r.reasons for r in quarantined.collect()] == ([reasons] * 2 if reasons else [])
    assert accepted.unionByName(quarantined.drop("reasons")).exceptAll(feed).isEmpty()
    assert accepted.count() + quarantined.count() == 2
