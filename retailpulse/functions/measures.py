"""Row-level measures of the order status fact.

Each measure is a Column over one order row; reports sum or average them. ``w`` is the
row's counting weight ``no_key`` (1 for one row per order, 0 for its extra provider rows),
and "delivered" means ``network_order_status = 'Delivered'``.  A counter is 0 when its
condition is false or unknown.  Some counters count rows (1) instead of weighted orders (w);
that distinction is deliberate and kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailpulse.functions.times import fractional_seconds

WEIGHTED = "weighted"


def _w() -> Column:
    return F.col("no_key")


def _status() -> Column:
    return F.col("network_order_status")


def _delivered() -> Column:
    return _status() == "Delivered"


def _food() -> Column:
    return F.col("category") == "F&B"


def _count(cond: Column, weight=WEIGHTED) -> Column:
    value = _w() if weight == WEIGHTED else F.lit(1)
    return F.when(cond, value).otherwise(F.lit(0))


def status_counts() -> dict[str, Column]:
    """Weighted order counts per canonical status."""
    return {
        "Confirmed": _w(),
        "Delivered": _count(_delivered()),
        "Cancelled": _count(_status() == "Cancelled"),
        "In Process": _count(_status() == "In Process"),
        "Part Delivered": _count(_status() == "Part Delivered"),
    }


def milestone_marks() -> dict[str, Column]:
    """Rows carrying a cancellation code (unweighted) and weighted shipped orders."""
    return {
        "Cancellation code cal": _count(F.col("cancellation_code").isNotNull(), None),
        "Shipped mark": _count(F.col("shipped_at").isNotNull()),
    }


def tat_compliance() -> dict[str, Column]:
    """Seconds past the promise, and delivered orders exactly on or beyond it."""
    breach = F.coalesce(F.col("tat_dif"), F.lit(0.0))
    return {
        "Tat breach": breach,
        "Delivered with TAT": _count(_delivered() & (breach == 0)),
        "Delivered beyond TAT": _count(_delivered() & (breach > 0)),
    }


def on_time_measures() -> dict[str, Column]:
    """Weighted delivered-by-promise orders, and the unweighted on-time flag."""
    ua, pt = F.col("updated_at"), F.col("promised_time")
    return {
        "DBO": _count(_delivered() & ua.isNotNull() & (ua <= pt)),
        "On time deliveries": F.coalesce(F.col("on_time_del"), F.lit(0.0)),
    }


def breach_time(as_of) -> dict[str, Column]:
    """Signed time past the promise: final update for closed orders, ``as_of`` for open ones."""
    as_of = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, (dt.datetime, str)) else as_of
    pt = F.col("promised_time")
    closed = fractional_seconds(pt, F.col("updated_at"))
    open_ = fractional_seconds(pt, as_of)
    secs = F.when(_status().isin("Delivered", "Cancelled"), closed).when(_status() == "In Process", open_)
    return {
        "Breach (mins)": secs / 60.0,
        "Breach (hrs)": secs / 3600.0,
        "Breach (days)": secs / 86400.0,
    }


def delivery_age_buckets() -> dict[str, Column]:
    """Delivered orders by whole days from creation to completion."""
    dd = F.col("day_diff")
    return {
        "Same Day": _count(_delivered() & (dd == 0)),
        "Next Day": _count(_delivered() & (dd == 1), None),
        "Day + 2": _count(_delivered() & (dd == 2), None),
        "More than 2 Days": _count(_delivered() & (dd > 2), None),
    }


def average_inputs() -> dict[str, Column]:
    """Values that reports average; NULL unless delivered."""
    cr, ua = F.col("created_at"), F.col("updated_at")
    return {
        "Average TAT (in mins)": F.when(_delivered(), F.col("tat_time")),
        "Avg Delivery (mins)": F.when(_delivered() & (F.col("min_diff") > 0), F.col("min_diff")),
        "F&B mins diff": F.when(_delivered() & _food(), fractional_seconds(cr, ua) / 60.0),
        "Non F&B days diff": F.when(_delivered() & (F.col("category") != "F&B"), F.timestamp_diff("DAY", cr, ua)),
    }


# Delivered F&B orders by minutes from creation to completion: (name, lower bound exclusive,
# upper bound inclusive, weighted).  The first bucket has no lower bound.
FOOD_MINUTE_BUCKETS = (
    ("Within 15 mins", None, 15, True),
    ("15 - 30 mins", 15, 30, True),
    ("30 - 45 mins", 30, 45, True),
    ("45 - 60 mins", 45, 60, True),
    ("60 - 120 mins", 60, 120, False),
    ("Above 120 mins", 120, None, False),
)

# Delivered orders by seconds past the promise: (name, lower exclusive, upper inclusive).
LATE_SECOND_BUCKETS = (
    ("TAT < 5 mins", 0, 300),
    ("TAT 5-15 mins", 300, 900),
    ("TAT 15-30 mins", 900, 1800),
    ("TAT 30-60 mins", 1800, 3600),
    ("TAT > 60 mins", 3600, None),
)

# Delivered orders by whole days past the promise: (name, exact days, or None for 'more than 4').
LATE_DAY_BUCKETS = (
    ("TAT+1", 1),
    ("TAT + 2", 2),
    ("TAT + 3", 3),
    ("TAT + 4", 4),
    ("TAT > 4", None),
)


def _between(c: Column, low, high) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c > low)
    if high is not None:
        cond = cond & (c <= high)
    return cond


def food_minute_buckets() -> dict[str, Column]:
    md = F.col("min_diff")
    return {
        name: _count(_delivered() & _food() & _between(md, low, high), WEIGHTED if weighted else None)
        for name, low, high, weighted in FOOD_MINUTE_BUCKETS
    }


def late_second_buckets() -> dict[str, Column]:
    td = F.col("tat_dif")
    return {name: _count(_delivered() & _between(td, low, high)) for name, low, high in LATE_SECOND_BUCKETS}


def late_day_buckets() -> dict[str, Column]:
    tdd = F.col("tat_diff_days")
    out = {
        name: _count(_delivered() & ((tdd == days) if days is not None else (tdd > 4)))
        for name, days in LATE_DAY_BUCKETS
    }
    out["TAT (Same day)"] = _count(
        _delivered() & (tdd < 1) & (F.col("promised_time") < F.col("updated_at"))
    )
    return out


def all_measures(as_of) -> dict[str, Column]:
    """The 40 fact measures, in the fact's column order."""
    status, marks, tat = status_counts(), milestone_marks(), tat_compliance()
    on_time, ages, avgs = on_time_measures(), delivery_age_buckets(), average_inputs()
    out: dict[str, Column] = {}
    out.update(status)
    out["Cancellation code cal"] = marks["Cancellation code cal"]
    out.update(tat)
    out["DBO"] = on_time["DBO"]
    out.update(breach_time(as_of))
    out.update(ages)
    out["On time deliveries"] = on_time["On time deliveries"]
    for name in ("Average TAT (in mins)", "Avg Delivery (mins)", "F&B mins diff"):
        out[name] = avgs[name]
    out.update(food_minute_buckets())
    out.update(late_second_buckets())
    out.update(late_day_buckets())
    out["Non F&B days diff"] = avgs["Non F&B days diff"]
    out["Shipped mark"] = marks["Shipped mark"]
    return out
