"""Typing of feed text: times, prices and batch times from file names."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from propflow.functions import batch_time_from_name, iso_datetime, unreadable_time, whole_price


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


def test_iso_datetime_accepts_space_t_and_fraction(spark):
    assert one(spark, iso_datetime, "2026-03-17 13:33:47") == dt.datetime(2026, 3, 17, 13, 33, 47)
    assert one(spark, iso_datetime, "2026-03-17T13:33:47") == dt.datetime(2026, 3, 17, 13, 33, 47)
    assert one(spark, iso_datetime, "2026-03-17 13:33:47.500") == dt.datetime(2026, 3, 17, 13, 33, 47, 500000)


def test_iso_datetime_rejects_impossible_and_foreign_text(spark):
    for text in ["2026-02-30 10:00:00", "not set", "31/04/2026 10:00", "2026-03-17", "2026-03-17 99:00:00"]:
        assert one(spark, iso_datetime, text) is None, text
        assert one(spark, unreadable_time, text) is True, text


def test_empty_time_is_null_not_unreadable(spark):
    assert one(spark, unreadable_time, None) is False
    assert one(spark, unreadable_time, "") is False


def test_whole_price_rounds_half_away_and_rejects_text(spark):
    assert one(spark, whole_price, "115000.5") == Decimal(115001)
    assert one(spark, whole_price, "-2.5") == Decimal(-3)
    assert one(spark, whole_price, ".5") == Decimal(1)
    assert one(spark, whole_price, "181000.00") == Decimal(181000)
    for text in ["n/a", "1,250", "", None]:
        assert one(spark, whole_price, text) is None


def test_batch_time_from_name(spark):
    f = batch_time_from_name
    assert one(spark, f, "leads_contacts_2026_03_14_091502-p003-01.csv") == dt.datetime(2026, 3, 14, 9, 15, 2)
    assert one(spark, f, "property_listings_latest-p000-00.csv") is None
    assert one(spark, f, "property_listings_2026_13_41_996100-p000-00.csv") is None
    assert one(spark, f, "x_2026_03_14_091502_2027_01_01_000000.csv") == dt.datetime(2026, 3, 14, 9, 15, 2)


def test_batch_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert one(spark, batch_time_from_name, "p_2026_03_08_023000.csv") == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
