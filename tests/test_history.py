"""Type-2 history: one-pass build, incremental steps and their agreement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propflow.functions import ntz
from propflow.operators import cleaning
from propflow.operators import history as H
from propflow.plans.listings import history_schema
from rows import DAY, listing, staged


def versions(df):
    return sorted(
        (r["listing_id"], r["effective_from"], r["effective_to"], r["is_current"], r["is_active"],
         None if r["price"] is None else int(r["price"]))
        for r in df.collect())


def fold(spark, rows, rule=H.SENTINEL):
    """Apply exports one by one with the incremental step."""
    df = staged(spark, rows)
    times = sorted({r[8] for r in rows})
    hist = None
    for t in times:
        batch = df.where(F.col("snapshot_ts") == ntz(t))
        if hist is None:
            hist = spark.createDataFrame([], history_schema())
        hist = H.apply_export(hist, batch, t, rule=rule).checkpoint()
    return hist


CASES = [
    listing("L1", 0), listing("L1", 1), listing("L1", 2, price=90), listing("L1", 3, price=100),
    listing("L2", 0), listing("L2", 2),                       # leaves and returns
    listing("L3", 1, city=None), listing("L3", 2, city=""),   # NULL against '' is no change
    listing("L4", 0, price=None), listing("L4", 1, price=-1),  # NULL against -1 is no change
    listing("L5", 0, agent="A1"), listing("L5", 1, agent="A2"),
    listing("L6", 3),                                          # listed late
    listing("L7", 0, updated=dt.datetime(2026, 2, 1)), listing("L7", 1, updated=dt.datetime(2026, 2, 2)),
]


def test_backfill_rules(spark):
    v = versions(H.build_history(staged(spark, CASES)))
    assert ("L1", DAY[1 - 1], DAY[2], False, True, 100) in v            # closed by a change, stays active
    assert ("L1", DAY[2], DAY[3], False, True, 90) in v
    assert ("L1", DAY[3], None, True, True, 100) in v                   # back to the first price
    assert ("L2", DAY[0], DAY[1], False, False, 100) in v                # delisted
    assert ("L2", DAY[2], DAY[3], False, False, 100) in v                # returns, then delisted
    assert [x for x in v if x[0] == "L3"] == [("L3", DAY[1], DAY[3], False, False, 100)]
    assert len([x for x in v if x[0] == "L4"]) == 1
    assert ("L5", DAY[1], DAY[2], False, False, 100) in v
    assert [x for x in v if x[0] == "L7"] == [("L7", DAY[0], DAY[2], False, False, 100)]


def test_backfill_equals_fold_of_steps(spark):
    assert versions(H.build_history(staged(spark, CASES))) == versions(fold(spark, CASES))


def test_model_flow_treats_null_and_empty_as_different(spark):
    v = versions(H.build_history(staged(spark, CASES), rule=H.NULL_SAFE))
    l3 = [x for x in v if x[0] == "L3"]
    assert len(l3) == 2 and all(x[3] == x[4] for x in l3)   # is_active equals is_current
    assert versions(H.build_history(staged(spark, CASES), rule=H.NULL_SAFE)) == \
        versions(fold(spark, CASES, rule=H.NULL_SAFE))


def test_same_export_twice_changes_nothing(spark):
    rows = [listing("L1", 0), listing("L2", 0)]
    hist = fold(spark, rows)
    again = H.apply_export(hist, staged(spark, rows), DAY[0])
    # A second application of the same export sees only unchanged keys.
    assert versions(again) == versions(hist)


def test_sequence_keys_follow_start_then_key(spark):
    hist = H.history_with_sequence_keys(H.build_history(staged(spark, CASES)))
    got = [(r["effective_from"], r["listing_id"], r["listing_sk"]) for r in hist.collect()]
    got.sort()
    assert [x[2] for x in got] == list(range(1, len(got) + 1))


def test_hash_key_format(spark):
    df = spark.createDataFrame([("L1", dt.datetime(2026, 3, 2, 5, 35, 44))], "listing_id string, effective_from timestamp_ntz")
    import hashlib
    expected = hashlib.md5(b"L1-2026-03-02 05:35:44.000000").hexdigest()
    assert H.with_hash_key(df).first()["listing_sk"] == expected


def test_null_key_fails(spark):
    with pytest.raises(ValueError):
        H.require_keys(staged(spark, [listing(None, 0)]))


def test_active_supply_counts_live_versions(spark):
    df = staged(spark, CASES)
    hist = H.build_history(df)
    got = {(r["batch_ts"], r["region"], r["property_type"]): r["active_listings"]
           for r in H.active_supply_by_export(hist, H.export_calendar(df)).collect()}
    expected = {}
    for t in sorted({r[8] for r in CASES}):
        n = sum(1 for r in hist.collect() if r["effective_from"] <= t and (r["effective_to"] is None or t < r["effective_to"]))
        expected[(t, "NORTH", "house")] = n
    assert got == expected


def test_staging_and_history_share_one_shuffle_and_sort(spark, capsys):
    # Loaded rows: the staged ones under their names before cleaning.
    loaded = staged(spark, [listing("L1", 0), listing("L1", 1)]).withColumnsRenamed(
        {"source_created_at": "created_at", "source_updated_at": "updated_at"})
    calendar = H.export_calendar(cleaning.export_rows(loaded))
    H.build_history(cleaning.stage_listings_by_export(loaded), calendar=calendar).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(listing_id") == 1 and plan.count("Sort [listing_id") == 1
