"""Fixed schemas of the feeds, the stored tables and the lookup tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw order feed: 27 text columns, one row per version of an item x fulfilment record.
ORDER_FEED_COLUMNS = (
    "network_order_id",
    "network_transaction_id",
    "buyer_np_name",
    "seller_np_name",
    "provider_id",
    "seller_name",
    "domain",
    "item_category",
    "item_consolidated_category",
    "order_status",
    "fulfillment_status",
    "cancellation_code",
    "f_cancellation_code",
    "on_confirm_sync_response",
    "on_confirm_error_code",
    "seller_pincode",
    "delivery_pincode",
    "o_created_at",
    "o_completed_at",
    "o_cancelled_at",
    "f_order_picked_up_at",
    "f_packed_at",
    "f_order_delivered_at",
    "promised_time_to_deliver_from_on_confirm",
    "promised_time_to_deliver_from_on_select",
    "row_updated_at",
    "f_rto_requested_at",
)

# Raw logistics feed: 35 text columns plus the road distance in km.
LOGISTICS_FEED_COLUMNS = (
    "bap_id",
    "bpp_id",
    "order_id",
    "transaction_id",
    "network_retail_order_id",
    "provider_name",
    "fulfillment_status",
    "fulfillment_type",
    "latest_order_status",
    "cancellation_code",
    "on_confirm_sync_response",
    "on_confirm_error_code",
    "pick_up_pincode",
    "delivery_pincode",
    "network_retail_order_category",
    "shipment_type",
    "motorable_distance",
    "cod_order",
    "order_created_at",
    "o_completed_on_date",
    "o_cancelled_at_date",
    "promised_time_to_deliver",
    "f_order_delivered_at_date",
    "f_order_picked_up_date",
    "f_out_for_delivery_since_date",
    "f_ready_to_ship_at_date",
    "f_cancelled_at_date",
    "f_agent_assigned_at_date",
    "pickup_tat",
    "rts_tat",
    "f_order_picked_up_date_from_fulfillment",
    "f_at_pickup_from_date",
    "f_at_delivery_from_date",
    "row_updated_at",
    "pickup_tat_duration",
    "rts_tat_duration",
)

ORDER_FEED_SCHEMA = StructType([StructField(c, StringType()) for c in ORDER_FEED_COLUMNS])
LOGISTICS_FEED_SCHEMA = StructType(
    [
        StructField(c, DoubleType() if c == "motorable_distance" else StringType())
        for c in LOGISTICS_FEED_COLUMNS
    ]
)


def _fields(spec: str) -> list[StructField]:
    types = {
        "string": StringType(),
        "timestamp_ntz": TimestampNTZType(),
        "date": DateType(),
        "double": DoubleType(),
        "int": IntegerType(),
    }
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ]))
    return out


# One day's cleansed order rows (the order stage).
ORDER_STAGE_SCHEMA = StructType(
    _fields(
        "buyer_np string, seller_np string, network_order_id string, provider_id string,"
        "seller_name string, seller_pincode string, delivery_pincode string,"
        "cancellation_code string, created_at timestamp_ntz, date date, domain string,"
        "on_time_del double, shipped_at timestamp_ntz, ready_to_ship timestamp_ntz,"
        "promised_time timestamp_ntz, tat_dif double, tat_diff_days double, day_diff double,"
        "min_diff double, tat_time double, no_key int, network_order_status string,"
        "updated_at timestamp_ntz, category string, consolidated_category string,"
        "row_updated_at timestamp_ntz, network_transaction_id string"
    )
)

# The stored order table: the stage without row_updated_at, plus the date a row was first stored.
ORDER_TABLE_SCHEMA = StructType(
    [f for f in ORDER_STAGE_SCHEMA.fields if f.name != "row_updated_at"]
    + [StructField("modified_date", DateType())]
)
ORDER_TABLE_COLUMNS = tuple(f.name for f in ORDER_TABLE_SCHEMA.fields)

# The order columns a matched upsert key keeps from the stored row.
ORDER_PRESERVED_COLUMNS = ("network_order_id", "modified_date")

# Shipment rollup: 14 grouping keys, then 15 per-group maxima.
SHIPMENT_GROUP_COLUMNS = (
    "bap_id",
    "bpp_id",
    "order_id",
    "transaction_id",
    "fulfillment_status",
    "cod_order",
    "date",
    "order_created_at",
    "cancellation_code",
    "latest_order_status",
    "retail_order_id",
    "pick_up_pincode",
    "delivery_pincode",
    "retail_category",
)
SHIPMENT_TABLE_SCHEMA = StructType(
    _fields(
        "bap_id string, bpp_id string, order_id string, transaction_id string,"
        "fulfillment_status string, cod_order string, date date,"
        "order_created_at timestamp_ntz, cancellation_code string,"
        "latest_order_status string, retail_order_id string, pick_up_pincode string,"
        "delivery_pincode string, retail_category string, shipment_type string,"
        "motorable_distance double, provider_name string, pickup_tat timestamp_ntz,"
        "rts_tat timestamp_ntz, f_ready_to_ship_at_date timestamp_ntz,"
        "f_at_pickup_from_date timestamp_ntz, f_agent_assigned_at_date timestamp_ntz,"
        "delivered_date timestamp_ntz, cancelled_date timestamp_ntz,"
        "picked_date timestamp_ntz, drop_row int, row_updated date,"
        "promised_time_to_deliver timestamp_ntz, fulfillment_type string"
    )
)
SHIPMENT_TABLE_COLUMNS = tuple(f.name for f in SHIPMENT_TABLE_SCHEMA.fields)

# The key on which a shipment load replaces stored rows.
SHIPMENT_REPLACE_KEY = ("bpp_id", "order_id", "transaction_id", "order_created_at")


def all_string_schema(columns) -> StructType:
    """Schema of a lookup table: every column is text."""
    return StructType([StructField(c, StringType()) for c in columns])
