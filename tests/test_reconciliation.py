"""Laws that tie jobs together, checked on sf0.001 with brute-force counts."""

from pyspark.sql import functions as F

from propflow.plans import leads, listings


def test_accepted_rows_equal_fact(spark, sf_small):
    disp = leads.lead_disposition(spark, sf_small)
    accepted = disp.where("disposition = 'accepted'").select(F.trim("contact_id")).distinct().count()
    assert accepted == leads.load_lead_facts(spark, sf_small).count()
    assert disp.count() == leads.file_lineage(spark, sf_small).count()


def test_approx_distinct_within_tolerance(spark, sf_small):
    est = leads.approx_daily_unique_contacts(spark, sf_small)
    rows = leads.cleaned_leads(spark, sf_small).where("contact_id is not null and contact_timestamp is not null")
    exact = rows.groupBy(F.to_date("contact_timestamp").alias("lead_date"), "contact_source").agg(
        F.count_distinct("contact_id").alias("exact"))
    j = exact.join(est, [exact.lead_date == est.lead_date,
                         exact.contact_source.eqNullSafe(est.contact_source)], "full_outer")
    bad = j.where(F.col("exact").isNull() | F.col("est_contacts").isNull()
                  | (F.abs(F.col("est_contacts") - F.col("exact")) > 0.03 * F.col("exact") + 3))
    assert bad.count() == 0


def test_quantiles_within_rank_error(spark, sf_small):
    ttfl = leads.time_to_first_lead(spark, sf_small).where("diff_hours_listed_to_lead is not null").collect()
    q = {(r["region"], r["property_type"]): r for r in leads.time_to_first_lead_quantiles(spark, sf_small).collect()}
    groups = {}
    for r in ttfl:
        groups.setdefault((r["region"], r["property_type"]), []).append(r["diff_hours_listed_to_lead"])
    import math
    for k, vals in groups.items():
        n = len(vals)
        assert q[k]["listings"] == n
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            v = q[k][col]
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - math.ceil(p * n)) <= max(1, 0.01 * n) or v in vals and \
                sum(1 for x in vals if x < v) < math.ceil(p * n) <= rank


def test_history_integrity(spark, sf_small):
    hist = listings.listing_history_backfill(spark, sf_small)
    assert hist.groupBy("listing_id", "effective_from").count().where("count > 1").count() == 0
    assert hist.select("listing_sk").distinct().count() == hist.count()
    cur = listings.current_listings(spark, sf_small)
    newest = listings.stage_listings(spark, sf_small)
    assert sorted(r[0] for r in cur.select("listing_id").collect()) == \
        sorted(r[0] for r in newest.select("listing_id").collect())
