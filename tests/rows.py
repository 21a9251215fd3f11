"""Small hand-made inputs. All ids, places and times are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

TS = T.TimestampNTZType()
STAGED = T.StructType([
    T.StructField("listing_id", T.StringType()), T.StructField("property_type", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("price", T.DecimalType(38, 0)), T.StructField("agent_id", T.StringType()),
    T.StructField("source_created_at", TS), T.StructField("source_updated_at", TS),
    T.StructField("snapshot_ts", TS), T.StructField("ingested_at", TS), T.StructField("file_name", T.StringType()),
])
FACT = T.StructType([
    T.StructField("contact_id", T.StringType()), T.StructField("listing_id", T.StringType()),
    T.StructField("contact_source", T.StringType()), T.StructField("contact_timestamp", TS),
    T.StructField("snapshot_ts", TS), T.StructField("file_name", T.StringType()), T.StructField("ingested_at", TS),
])

DAY = [dt.datetime(2026, 3, d, 6, 0, 0) for d in range(1, 29)]


def listing(lid, day, price=100, city="Alba", region="NORTH", ptype="house", agent="A1", updated=None):
    t = DAY[day]
    return (lid, ptype, city, region, None if price is None else Decimal(price), agent,
            dt.datetime(2026, 1, 1), updated or t, t, t + dt.timedelta(minutes=5), f"property_listings_{day}.csv")


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED)


def lead(cid, lid, ts, source="paid", snap=None, ingested=None, file_name="leads_1.csv"):
    snap = snap or ts
    return (cid, lid, source, ts, snap, file_name, ingested or snap)


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT)
