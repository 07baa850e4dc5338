"""Cleansing rules on hand-made values: every CASE arm and NULL path that decides a number."""

from __future__ import annotations

import datetime as dt
from retailpulse.functions.text import clean_pincode, clean_seller_name, normalize_header, normalize_header_text


def one(spark, expr, schema, values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).collect()[0]["x"]


def test_pincodes_and_names(spark):
    s = "p string"
    assert one(spark, clean_pincode("p", fold_case=False), s, ("56xxx1",)) == "56xxx1"
    assert one(spark, clean_pincode("p", fold_case=True), s, ("56xxx1",)) == "Undefined"
    for bad in (None, "", "null", "******", "XXXXXX"):
        assert one(spark, clean_pincode("p", fold_case=False), s, (bad,)) == "Undefined"
    assert one(spark, clean_pincode("p", fold_case=False), s, (" 560001",)) == " 560001"
    assert one(spark, clean_seller_name("p"), s, ("\t Happy Shop  ",)) == "happy shop"
    # a no-break space is not whitespace for trimming
    assert one(spark, clean_seller_name("p"), s, ("Shop\u00a0",)) == "shop\u00a0"


def test_header_normalisation(spark):
    assert normalize_header_text(" Email Address ") == "emailaddress"
    assert normalize_header_text("TSP-Secondary") == "tsp_secondary"
    assert one(spark, normalize_header("h"), "h string", (" Email Address ",)) == "emailaddress"
    assert one(spark, normalize_header("h"), "h string", ("TSP-Secondary",)) == "tsp_secondary"
