"""Loads on top of stored tables: the next export, the newest export alone, leads landed later."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from propflow.functions import ntz
from propflow.operators import cleaning, history as H
from propflow.plans import leads as lead_jobs, listings as listing_jobs
from propflow.sources import feeds
from propflow.sources.tables import TableStore
from rows import DAY, listing, staged


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_next_export_extends_the_stored_history(spark, sf_small, tmp_path):
    root = str(tmp_path)
    got = listing_jobs.apply_next_export(spark, sf_small, root)
    store = TableStore(spark, root)
    first, second = (spark.read.parquet(f"{root}/listing_history/v={v:06d}") for v in store.versions("listing_history"))
    exports = cleaning.stage_listings_by_export(feeds.loaded_listings(spark, sf_small))
    cut = ntz(listing_jobs.NEXT_EXPORT_FROM)
    t = exports.where(F.col("snapshot_ts") >= cut).agg(F.min("snapshot_ts")).first()[0]
    assert H.compare_histories(got, H.build_history(exports.where(F.col("snapshot_ts") <= ntz(t)))).isEmpty()
    key = ["listing_id", "effective_from", "listing_sk"]
    assert first.select(key).exceptAll(second.select(key)).isEmpty()
    top = first.agg(F.max("listing_sk")).first()[0]
    new = second.where(F.col("effective_from") == ntz(t)).orderBy("listing_id").select("listing_sk").collect()
    assert [r[0] for r in new] == list(range(top + 1, top + 1 + len(new)))
    assert rows(listing_jobs.apply_next_export(spark, sf_small, root)) == rows(got)
    assert len(store.versions("listing_history")) == 2
    with pytest.raises(ValueError):
        listing_jobs.apply_next_export_to_store(store, exports, t - dt.timedelta(days=1))


def test_an_export_that_only_closes_versions_counts_as_applied(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    listing_jobs.write_history(store, H.build_history(staged(spark, [listing("L1", 0), listing("L2", 0), listing("L1", 2)])))
    assert listing_jobs.get_last_applied(store, "listing_history") == DAY[2]
    with pytest.raises(ValueError):
        listing_jobs.apply_next_export_to_store(store, staged(spark, [listing("L2", 1)]), DAY[1])


def test_refresh_takes_the_newest_export_alone(spark, sf_small, tmp_path):
    root = str(tmp_path)
    got = listing_jobs.refresh_listing_dimension(spark, sf_small, root)
    batch = listing_jobs.stage_listings(spark, sf_small).withColumn("active_from", F.col("snapshot_ts"))
    assert rows(got) == rows(batch.select(got.columns)) != []
    assert rows(listing_jobs.refresh_listing_dimension(spark, sf_small, root)) == rows(got)


def test_later_leads_replace_stored_rows_even_if_older(spark, sf_small, tmp_path):
    root, cut = str(tmp_path), lead_jobs.UPSERT_FROM
    rank = lambda r: tuple((v is not None, v) for v in (r.snapshot_ts, r.ingested_at, r.contact_timestamp, r.contact_source))
    valid = sorted(lead_jobs.valid_leads(spark, sf_small).collect(), key=rank)
    want = {r.contact_id: tuple(r) for r in valid if r.ingested_at < cut}
    want |= {r.contact_id: tuple(r) for r in valid if r.ingested_at >= cut}
    got = rows(lead_jobs.lead_fact_upsert(spark, sf_small, root))
    assert got == sorted(want.values(), key=str)
    assert rows(lead_jobs.lead_fact_upsert(spark, sf_small, root)) == got
