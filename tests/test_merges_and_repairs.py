"""Merges that leave files alone, late exports, saved views, and the reports on agents and time on market."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propflow.functions import ntz
from propflow.operators import analytics as A
from propflow.operators import history as H
from propflow.plans import leads as lead_jobs
from propflow.sources.tables import TableStore
from rows import DAY, facts, lead, listing, staged


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_merged_fact_equals_one_load(spark, sf_small, tmp_path):
    root = str(tmp_path)
    report = lead_jobs.incremental_fact_merge(spark, sf_small, root)
    merged = TableStore(spark, root).view("fact_leads")
    whole = lead_jobs.load_lead_facts(spark, sf_small)
    assert rows(merged, *whole.columns) == rows(whole, *whole.columns)
    late = whole.where(F.col("ingested_at") >= ntz(lead_jobs.UPSERT_FROM))
    assert rows(report, "contact_id", "listing_id") == rows(late, "contact_id", "listing_id")
    assert lead_jobs.incremental_fact_merge(spark, sf_small, root).isEmpty()


def test_views_are_read_by_other_sessions_and_follow_loads(spark, sf_small, tmp_path):
    out = lead_jobs.shared_report_views(spark, sf_small, str(tmp_path))
    whole = lead_jobs.report_summary(spark, sf_small)
    assert rows(out.where("second_leads > 0"), "region", "property_type", "second_leads", "second_listings") == rows(whole, *whole.columns)
    reader = TableStore(spark.newSession(), str(tmp_path))
    assert reader.view("active_leads").count() == lead_jobs.active_leads(spark, sf_small).count()
    assert not reader.view("report_detailed").isEmpty()


def test_flows_differ_in_superseded_versions_and_nulls(spark):
    exports = staged(spark, [listing("L1", 0, 10), listing("L1", 1, 11), listing("L2", 0, city=None), listing("L2", 1, city="")])
    found = H.compare_histories(H.build_history(exports), H.build_history(exports, rule=H.NULL_SAFE))
    assert rows(found, "listing_id", "effective_from", F.col("l").isNull().alias("model_only"), "differing") == [
        ("L1", DAY[0], False, ["is_active"]),
        ("L2", DAY[0], False, ["effective_to", "is_active", "is_current"]), ("L2", DAY[1], True, [])]


def test_time_on_market_counts_live_listings_up_to_now(spark):
    # Created 2026-01-01, so an export of March n finds them at the age of 58 + n days.
    exports = staged(spark, [listing("L1", 0), listing("L2", 0), listing("L3", 1), listing("L2", 1), listing("L3", 2), listing("L4", 2),
                             listing("L4", 3)])
    got = A.time_on_market(H.build_history(exports), exports.agg(F.max("snapshot_ts")).scalar())
    # L1 leaves at 60 (with L2 and L3 there), L2 at 61 (L3 and L4 there), L3 at 62 (L4 there).
    assert rows(got, *got.columns[1:4]) == [(60, 3, 1), (61, 3, 1), (62, 2, 1)]
    assert [r[0] for r in got.orderBy("age_days").select("share_remaining").collect()] == pytest.approx([2 / 3, 4 / 9, 2 / 9])


def test_agents_and_underperforming_listings(spark):
    exports = staged(spark, [listing("L1", 0, agent=None), listing("L2", 0), listing("L3", 0, region=None), listing("L4", 1),
                             listing("L1", 1, agent=None), listing("L2", 1), listing("L3", 1, region=None)])
    history = H.build_history(exports)
    current = H.current_listings(history)
    active = facts(spark, [lead("C1", "L1", DAY[9]), lead("C2", "L1", DAY[9]), lead("C3", "L2", DAY[0])])
    digest = A.agent_digest(current, active, DAY[10])
    assert rows(digest, *digest.columns) == [("A1", 3, 1, ["L2", "L3", "L4"]), (None, 1, 2, [])]
    got = A.underperforming_listings(current, active, history, DAY[10] + dt.timedelta(hours=12))
    # Rates of L1, L2 and L4: 2, 1 and 0 leads in 10.5, 10.5 and 9.5 days.
    assert rows(got, "listing_id", "live_days", "leads", F.round("performance", 6)) == [
        ("L1", 10.5, 2, 2.0), ("L2", 10.5, 1, 1.0), ("L3", 10.5, 0, None), ("L4", 9.5, 0, 0.0)]


@pytest.mark.parametrize("source, appended", [("paid", True), (None, False)])
def test_append_is_refused_if_a_required_column_has_nulls(spark, tmp_path, source, appended):
    data, root = str(tmp_path / "data"), str(tmp_path / "store")
    spark.createDataFrame(
        [("C1", "L1", "paid", "2026-03-01 10:00:00", DAY[0], "leads_contacts_2026_03_01_120000.csv"),
         ("C2", "L1", source, "2026-03-01 11:00:00", DAY[0], "leads_contacts_2026_03_01_120000.csv")],
        "contact_id string, listing_id string, contact_source string, contact_timestamp string, ingested_at timestamp, file_name string",
    ).write.parquet(f"{data}/lead_contacts.parquet")
    counts = dict(map(tuple, lead_jobs.append_with_required_check(spark, data, root).collect()))
    assert counts == {"contact_id": 0, "listing_id": 0, "contact_source": int(not appended), "contact_timestamp": 0}
    store = TableStore(spark, root)
    assert store.exists("fact_leads") == store.get_state("fact_leads_append")["appended"] == appended
