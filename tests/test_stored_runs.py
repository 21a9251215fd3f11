"""Jobs that own tables: streams cut anywhere, replays that stop and resume, keys in any session zone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from propflow.functions import ntz
from propflow.operators import history as H
from propflow.sources.tables import TableStore

DAY = dt.datetime(2026, 3, 2, 6)
HEADER = "listing_id|property_type|city|region|price|created_at|updated_at|agent_id"


def listing(name, price):
    return f"{name}|house|Rom|LAZIO|{price}|2026-03-01 10:00:00|2026-03-01 10:00:00|A1"


def land(folder, files):
    """Files (name, lines, hours after DAY) with their load times."""
    clock = []
    for name, lines, hours in files:
        path = os.path.join(folder, name)
        with open(path, "w") as out:
            out.write("\n".join([HEADER, *lines]) + "\n")
        at = DAY + dt.timedelta(hours=hours)
        os.utime(path, (at.timestamp(),) * 2)
        clock.append((name, at))
    return clock


def test_state_keeps_the_newest_document(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.get_state("s") is None
    for i in range(3):
        store.put_state("s", {"i": i})
    assert TableStore(spark, str(tmp_path / "store")).get_state("s") == {"i": 2}


def test_hash_keys_tell_times_in_a_clock_change_apart(spark):
    # In the session's zone the hour from 02:00 to 03:00 does not exist on this day.
    times = [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 3, 30)]
    rows = spark.range(1).select(F.explode(F.array(*map(ntz, times))).alias("effective_from")).withColumn("listing_id", F.lit("L"))
    want = {r[0] for r in spark.sql("select md5(concat('L-2026-03-08 0', h, ':30:00.000000')) from values (2), (3) t(h)").collect()}
    assert {r.listing_sk for r in H.with_hash_key(rows).collect()} == want
