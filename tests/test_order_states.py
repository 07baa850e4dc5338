"""Drifted statuses and restated figures against walks over the load days, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from retailpulse.plans.order_states import changed_rows, drifted_orders, restated_figures
from tests.conftest import rows_of
from tests.helpers import item, order_feed

STATUS_OF = {"Completed": "Delivered", "Cancelled": "Cancelled", "Accepted": "In Process"}


def feed_rows(seed: int, n: int) -> list[dict]:
    draw = random.Random(seed)
    rows = [
        item(
            network_order_id=draw.choice(["o1", "O1", "o2", "o3", "o4"]),
            provider_id=draw.choice(["p1", "p2", None]),
            item_consolidated_category=draw.choice(["Grocery", "Fashion"]),
            item_category="Retail",
            order_status=draw.choice(list(STATUS_OF)),
            o_created_at=draw.choice([None, "2025-09-01T08:00:00", "2025-09-02T08:00:00", "2025-09-02"]),
            row_updated_at=f"2025-09-{draw.randrange(1, 9):02d}T{draw.randrange(3):02d}:00:00",
        )
        for _ in range(n)
    ]
    return rows + draw.sample(rows, n // 4)


def shared(statuses) -> str:
    return next(iter(statuses)) if len(statuses) == 1 else "In Process"


def by_order(rows: list[dict]) -> dict[str, list[dict]]:
    orders = defaultdict(list)
    for row in rows:
        orders[row["network_order_id"].lower()].append(row)
    return orders


def test_drifted_orders_equal_a_walk_over_their_rows(spark):
    listed = 0
    for seed in range(4):
        rows, expected = feed_rows(seed, 14), Counter()
        for order, own in by_order(rows).items():
            last_day = max(r["row_updated_at"] for r in own)[:10]
            items = defaultdict(list)
            for r in own:
                items[r["provider_id"], r["item_consolidated_category"]].append(r)
            loaded = {STATUS_OF[r["order_status"]] for r in own if r["row_updated_at"][:10] == last_day}
            current, missed = set(), 0
            for versions in items.values():
                latest = max(r["row_updated_at"] for r in versions)
                missed += latest[:10] != last_day
                current |= {STATUS_OF[r["order_status"]] for r in versions if r["row_updated_at"] == latest}
            if shared(loaded) != shared(current):
                expected[order, "t1", last_day, shared(loaded), shared(current), missed] += 1
        found = drifted_orders(changed_rows(order_feed(spark, rows)))
        assert rows_of(found.withColumn("last_load_day", found.last_load_day.cast("string"))) == expected
        listed += len(expected)
    assert listed


def test_restated_figures_equal_reports_made_after_each_day(spark):
    rows = feed_rows(9, 60)
    state, before, expected = {}, Counter(), Counter()
    for day in sorted({r["row_updated_at"][:10] for r in rows}):
        for order, own in by_order([r for r in rows if r["row_updated_at"][:10] == day]).items():
            dates = [r["o_created_at"][:10] for r in own if r["o_created_at"] and "T" in r["o_created_at"]]
            categories = {r["item_consolidated_category"] for r in own}
            category = categories.pop() if len(categories) == 1 else "Multi Category"
            state[order] = (max(dates, default=None), category, shared({STATUS_OF[r["order_status"]] for r in own}))
        after = Counter()
        for date, category, status in state.values():
            after[date, category, "orders"] += 1
            after[date, category, status] += 1
        for date, category in {k[:2] for k in after | before}:
            keys = [(date, category, f) for f in ("orders", "Delivered", "Cancelled")]
            now, change = [after[k] for k in keys], [after[k] - before[k] for k in keys]
            if any(change):
                expected[day, date, category, *now, *change] += 1
        before = after
    found = restated_figures(changed_rows(order_feed(spark, rows)))
    found = found.withColumns({c: found[c].cast("string") for c in ("load_day", "order_date")})
    assert rows_of(found) == expected


def test_rows_without_ids_times_or_confirmation_change_nothing(spark):
    rows = [
        item(network_order_id=None),
        item(network_transaction_id=None),
        item(row_updated_at="2025-09-24"),
        item(row_updated_at=None),
        item(on_confirm_sync_response="nack"),
    ]
    assert changed_rows(order_feed(spark, rows)).count() == 0
    assert drifted_orders(changed_rows(order_feed(spark, []))).count() == 0
    assert restated_figures(changed_rows(order_feed(spark, []))).count() == 0


def test_an_unreadable_milestone_does_not_change_a_status(spark):
    rows = order_feed(spark, [item(o_cancelled_at="soon"), item(o_cancelled_at="2025-09-24T11:00:00")])
    assert {r.status for r in changed_rows(rows).collect()} == {"In Process", "Cancelled"}
