"""Orders followed from creation to the door, over the order table and the logistics feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions import rules
from retailpulse.functions.times import fractional_seconds, parse_feed_time
from retailpulse.sources.feeds import read_logistics_feed, read_order_table, table_path

# Times of a shipment row that tell when it was picked up and delivered, best first.
PICKED = ("f_order_picked_up_date_from_fulfillment", "f_order_picked_up_date", "f_out_for_delivery_since_date")
DELIVERED = ("f_at_delivery_from_date", "o_completed_on_date", "f_order_delivered_at_date")
# Legs in the order travelled, with the times that they lie between.
LEGS = {
    "preparation": ("created_at", "packed_at"),
    "pickup": ("packed_at", "picked_at"),
    "transit": ("picked_at", "delivered_at"),
}


def _first_time(columns: tuple[str, ...]):
    return F.coalesce(*[F.when(F.length(c) == 19, parse_feed_time(c)) for c in columns])


def journeys(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order with an accepted shipment row: its times, the minutes of each leg, and the longest leg.

    Ids are compared in lower case.  A leg with an unknown end is NULL and never the longest; of equally
    long ones the earlier counts.  Both inputs are reduced to a row per order before they are joined.
    """
    order_id = F.lower("network_order_id").alias("network_order_id")
    ordered = orders.where("network_order_id != ''").groupBy(order_id).agg(
        F.min("created_at").alias("created_at"),
        F.max("ready_to_ship").alias("packed_at"),
        F.max("promised_time").alias("promised_at"),
    )
    accepted = rules.confirm_rejected("on_confirm_sync_response", "on_confirm_error_code") == 0
    shipped = shipments.where(accepted).groupBy(F.lower("network_retail_order_id").alias("network_order_id")).agg(
        F.max(_first_time(PICKED)).alias("picked_at"), F.max(_first_time(DELIVERED)).alias("delivered_at")
    )
    minutes = {leg: fractional_seconds(*ends) / 60 for leg, ends in LEGS.items()}
    longest = F.greatest(*minutes.values())
    return ordered.join(shipped, "network_order_id").select(
        "network_order_id",
        "created_at",
        "packed_at",
        "picked_at",
        "delivered_at",
        "promised_at",
        *[m.alias(f"{leg}_minutes") for leg, m in minutes.items()],
        (fractional_seconds("promised_at", "delivered_at") / 60).alias("late_minutes"),
        F.coalesce(*[F.when(m == longest, leg) for leg, m in minutes.items()]).alias("longest_leg"),
    )


def order_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journey of every stored order that the logistics feed has a shipment of."""
    return journeys(
        read_order_table(spark, table_path(data_dir, "order_history")),
        read_logistics_feed(spark, table_path(data_dir, "logistics_feed")),
    )
