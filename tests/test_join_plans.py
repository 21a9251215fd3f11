"""How leads and listings are brought together, on made-up rows: what a listing with very many leads costs depends on it."""

import pytest

from propflow.operators import demand as D, history as H, leads as L
from propflow.plans import leads as lead_jobs
from rows import DAY, facts, lead, listing, staged


@pytest.fixture
def plan(capsys):
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return text


@pytest.fixture
def feeds_dir(spark, tmp_path):
    listings = [("L1", "house", "Rom", "LAZIO", "10", "2026-01-01 00:00:00", None, "A1", DAY[0], "property_listings_2026_03_01_060000.csv")]
    spark.createDataFrame(listings, "listing_id string, property_type string, city string, region string, price string, created_at string, "
                          "updated_at string, agent_id string, ingested_at timestamp_ntz, file_name string").write.parquet(f"{tmp_path}/listing_snapshots.parquet")
    leads = [(c, lid, "paid", "2026-03-01 10:00:00", DAY[1], "leads_contacts_2026_03_02_060000.csv") for c, lid in (("C1", "L1"), ("C1", "L1"), ("C2", "L2"), (None, "L1"))]
    spark.createDataFrame(leads, "contact_id string, listing_id string, contact_source string, contact_timestamp string, "
                          "ingested_at timestamp_ntz, file_name string").write.parquet(f"{tmp_path}/lead_contacts.parquet")
    return str(tmp_path)


def test_valid_leads_are_joined_with_stored_listings(spark, feeds_dir, plan):
    valid = lead_jobs.valid_leads(spark, feeds_dir)
    assert "Window" not in plan(valid)
    assert [r.contact_id for r in valid.collect()] == ["C1", "C1"]


def test_merged_leads_are_joined_with_stored_listings(spark, feeds_dir, tmp_path):
    changed = lead_jobs.incremental_fact_merge(spark, feeds_dir, f"{tmp_path}/store")
    assert changed.count() == 0
    assert (tmp_path / "store/current_ids").is_dir()


def test_choosing_a_delivery_shuffles_each_value_once(spark, plan):
    best = L.latest_delivery(facts(spark, [lead("C1", "L1", DAY[0], source=None), lead("C1", "L1", DAY[0]), lead("C1", None, DAY[0])]))
    assert "max_by" not in plan(best)
    assert [(r.listing_id, r.contact_source) for r in best.collect()] == [("L1", "paid")]


def test_export_changes_go_through_the_listings_once(spark, plan):
    changes = H.export_changes(staged(spark, [listing("L1", 0), listing("L2", 0), listing("L1", 1, price=90), listing("L2", 2)]))
    assert "Union" not in plan(changes)
    assert sorted((r.listing_id, DAY.index(r.batch_ts), r.change) for r in changes.collect()) == [
        ("L1", 0, "new"), ("L1", 1, "changed"), ("L1", 2, "missing"), ("L2", 0, "new"), ("L2", 1, "missing"), ("L2", 2, "new")]


def test_movement_shuffles_leads_by_contact_once(spark, plan):
    exports = staged(spark, [listing("L1", 0), listing("L1", 1), listing("L2", 1)])
    leads = facts(spark, [lead("C1", "L1", DAY[0]), lead("C1", "L2", DAY[0]), lead("C2", "L2", DAY[1])])
    moves = D.kpi_movement(leads, H.build_history(exports), H.export_calendar(exports))
    assert plan(moves).count("hashpartitioning(contact_id") == 1
    assert sorted((DAY.index(r.run_ts), r.leads_before, r.new_contacts, r.leads_after) for r in moves.collect()) == [(0, 0, 1, 1), (1, 1, 1, 2)]
