"""Builders of small feed rows for tests: every column NULL unless given."""

from __future__ import annotations

from retailpulse.schemas import LOGISTICS_FEED_SCHEMA, ORDER_FEED_SCHEMA


def order_feed(spark, rows: list[dict]):
    cols = [f.name for f in ORDER_FEED_SCHEMA.fields]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ORDER_FEED_SCHEMA)


def logistics_feed(spark, rows: list[dict]):
    cols = [f.name for f in LOGISTICS_FEED_SCHEMA.fields]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], LOGISTICS_FEED_SCHEMA)


def item(**kw) -> dict:
    """An accepted order feed row of order 'o1' on 2025-09-24, overridden by ``kw``."""
    base = {
        "network_order_id": "o1",
        "network_transaction_id": "t1",
        "buyer_np_name": "buyer.example/bap",
        "seller_np_name": "seller.example/bpp",
        "provider_id": "p1",
        "seller_name": "Shop",
        "domain": "RET10",
        "item_category": "Grocery",
        "item_consolidated_category": "Grocery",
        "order_status": "Accepted",
        "on_confirm_sync_response": "ACK",
        "seller_pincode": "560001",
        "delivery_pincode": "560002",
        "o_created_at": "2025-09-24T10:00:00",
        "promised_time_to_deliver_from_on_confirm": "2025-09-24T12:00:00",
        "row_updated_at": "2025-09-24T10:05:00",
    }
    base.update(kw)
    return base
