"""Lead-side jobs: routing into the fact and quarantine, marts, reports and
the business questions. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow import schemas as S
from propflow.operators import analytics as A
from propflow.operators import demand as D
from propflow.functions import ntz, unreadable_time
from propflow.operators import cleaning, history as H, leads as L, marts as M
from propflow.plans import listings as PL
from propflow.plans.workspace import run_store, run_together
from propflow.sources import feeds
from propflow.sources.partitions import PartitionedTable
from propflow.sources.tables import TableStore

AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)
UPSERT_FROM = dt.datetime(2026, 4, 15)


def cleaned_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_leads(feeds.loaded_leads(spark, data_dir))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lead rows with the batch time carried in their file name."""
    return feeds.with_batch_time(feeds.read_feed_table(spark, data_dir, "lead_contacts"))


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_leads(spark, data_dir)


def current_ids(store, data_dir: str) -> DataFrame:
    """The ids of the current listings, as a stored table.

    Spark can split the leads of a listing with very many among tasks only if
    what they are joined with is not the end of the job that builds the history.
    """
    return store.replace(PL.current_listing_frame(store.spark, data_dir).select("listing_id"), "current_ids")


def valid_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.valid_leads(cleaned_leads(spark, data_dir), current_ids(run_store(spark, "valid-leads"), data_dir))


def lead_fact(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """The fact from all cleaned leads: the preferred valid delivery per contact."""
    return L.latest_delivery(L.valid_leads(cleaned, current))


def fact_table(store) -> PartitionedTable:
    """The lead fact, by day of delivery: most deliveries are new or replace recent ones."""
    return PartitionedTable(store, "fact_leads", F.to_date("snapshot_ts"))


def daily_mart(store) -> PartitionedTable:
    """The daily distinct-contact mart, by day."""
    return PartitionedTable(store, "mart_daily_leads", F.col("lead_date"))


# -- the load job ------------------------------------------------------------------

def run_lead_load(store, cleaned: DataFrame, current: DataFrame, run_token: str = "000001",
                  run_ts=None) -> DataFrame:
    """Route leads: upsert the fact, append unseen quarantine rows.

    The merge source is checked for NULL required columns before anything is
    written. A rerun over the same leads (same ``run_token``) changes nothing.
    With ``run_ts`` the contacts new to the fact and newly quarantined by this run are
    logged, which the retry report reads.
    """
    current = store.replace(current, "current_listings")
    source = lead_fact(cleaned, current).persist()
    L.check_required(source)
    target = store.read("fact_leads")
    merged = source if target is None else L.upsert(target, source)
    existing = store.read_chunks("fact_leads_quarantine", exclude=run_token)
    orphans = L.quarantine_rows(cleaned, current, existing)

    def quarantine():
        store.append(orphans, "fact_leads_quarantine", run_token)
        if run_ts is not None:
            rows = store.read_chunk("fact_leads_quarantine", run_token)
            store.append(rows.where("contact_id is not null").select("contact_id", ntz(run_ts).alias("run_ts")),
                         "quarantine_log", run_token)

    def admit():
        # Logged before the fact holds the contacts; a run repeated after a stop keeps its log.
        if run_ts is not None and not store.has_chunk("admission_log", run_token):
            # Stored contacts that this run does not load are left out first, so that they need no shuffle.
            new = source if target is None else source.join(
                target.join(source.select("contact_id"), "contact_id", "left_semi").select("contact_id"), "contact_id", "left_anti")
            store.append(new.select("contact_id", ntz(run_ts).alias("run_ts")), "admission_log", run_token)
        store.replace(merged.select(*S.FACT_COLUMNS), "fact_leads")

    run_together(store.spark, admit, quarantine)
    source.unpersist()
    return store.read("fact_leads")


def publish_active_leads(store) -> DataFrame:
    """Publish the fact rows whose listing is current, now and after every later load."""
    return store.publish_view(
        "active_leads", "SELECT f.* FROM {fact_leads} f LEFT SEMI JOIN {current_listings} c ON f.listing_id = c.listing_id")


def load_lead_facts(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Route every raw lead against the current listings; returns the fact."""
    store = run_store(spark, "leads", root)
    fact = run_lead_load(store, cleaned_leads(spark, data_dir), PL.current_listing_frame(spark, data_dir))
    publish_active_leads(store)
    return fact


def quarantine_leads(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Append the orphan leads not yet quarantined; returns the quarantine table."""
    store = run_store(spark, "quarantine", root)
    existing = store.read_chunks("fact_leads_quarantine", exclude="run")
    rows = L.quarantine_rows(cleaned_leads(spark, data_dir), current_ids(store, data_dir), existing)
    store.append(rows, "fact_leads_quarantine", "run")
    return store.read("fact_leads_quarantine")


def fact_and_current(spark: SparkSession, data_dir: str, history: DataFrame = None, store: TableStore = None):
    """The lead fact and current listings of all landed data, as stored tables.

    Marts and reports read both several times; stored, the raw feeds are
    typed and the history is built once. ``history`` saves building it again.
    """
    store = store or run_store(spark, "lead-inputs")
    current = PL.current_listing_frame(spark, data_dir) if history is None else H.current_listings(history)
    current = store.replace(current, "current_listings")
    return store.replace(lead_fact(cleaned_leads(spark, data_dir), current), "fact_leads"), current


def active_leads(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """The active-lead view, published over the stored fact and current listings."""
    store = run_store(spark, "active", root)
    fact_and_current(spark, data_dir, store=store)
    return publish_active_leads(store)


def active_and_current(spark: SparkSession, data_dir: str):
    """Active leads and current listings for one run over all landed data.

    A fact built in this run from the same current listings holds only leads
    of current listings, so it already equals the active view; the second
    semi join (needed for a fact kept across runs) is skipped.
    """
    fact, current = fact_and_current(spark, data_dir)
    return fact, current


def lead_fact_upsert(spark: SparkSession, data_dir: str, root: str = None, cutoff=UPSERT_FROM) -> DataFrame:
    """Merge leads landed from ``cutoff`` into the fact built from earlier ones."""
    store = run_store(spark, "upsert", root)
    cleaned = cleaned_leads(spark, data_dir)
    current = store.replace(PL.current_listing_frame(spark, data_dir), "current_listings")
    cut = ntz(cutoff)
    if store.read("fact_leads") is None:
        store.replace(lead_fact(cleaned.where(F.col("ingested_at") < cut), current), "fact_leads")
    target = store.read("fact_leads")
    source = lead_fact(cleaned.where(F.col("ingested_at") >= cut), current)
    return store.replace(L.upsert(target, source), "fact_leads")


def incremental_fact_merge(spark: SparkSession, data_dir: str, root: str = None, cutoff=UPSERT_FROM) -> DataFrame:
    """Merge leads landed from ``cutoff`` into the stored fact, rewriting only days of delivery with replaced rows.

    Returns the contacts whose fact row changed. A second run over the same
    ``root`` finds nothing to change.
    """
    store = run_store(spark, "merge", root)
    fact = fact_table(store)
    current = current_ids(store, data_dir)
    cleaned = cleaned_leads(spark, data_dir)
    if not fact.exists():
        first = lead_fact(cleaned.where(F.col("ingested_at") < ntz(cutoff)), current).persist()
        L.check_required(first)
        fact.replace_parts(first)
        first.unpersist()
    source = lead_fact(cleaned.where(F.col("ingested_at") >= ntz(cutoff)), current).persist()
    L.check_required(source)
    changes = store.replace(fact.changes(source, "contact_id", L.delivery_order()), "fact_changes")
    fact.apply(changes, "contact_id")
    source.unpersist()
    return changes.select("contact_id", F.when(F.col("replaced").isNull(), "inserted").otherwise("updated").alias("action"),
                          "listing_id", "contact_source", "contact_timestamp", "snapshot_ts", "ingested_at")


def append_with_required_check(spark: SparkSession, data_dir: str, root: str = None,
                               load_clock=None) -> DataFrame:
    """Null counts of the required fact columns; append only when all are 0.

    Whether the append happened is kept as the store's state ``fact_leads_append``.
    """
    store = run_store(spark, "guarded", root)
    rows = cleaning.clean_leads(feeds.type_leads(
        feeds.read_feed_table(spark, data_dir, "lead_contacts"),
        ingested_at=load_clock if load_clock is not None else F.localtimestamp()))
    counts = L.required_null_counts(rows).checkpoint(eager=True)
    missing = {r["column_name"]: r["null_rows"] for r in counts.where(F.col("null_rows") > 0).collect()}
    if not missing:
        store.append(rows.select(*S.FACT_COLUMNS), "fact_leads", "append-0001")
    store.put_state("fact_leads_append", {"appended": not missing, "null_rows": missing})
    return counts


# -- marts and reports --------------------------------------------------------------

def mart_daily_leads(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Rebuild and replace the daily distinct-contact mart."""
    store = run_store(spark, "marts", root)
    return store.replace(M.mart_daily_leads(*active_and_current(spark, data_dir)), "mart_daily_leads")


def kpi_leads_per_active_listing(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Rebuild and replace the leads-per-listing KPI table."""
    store = run_store(spark, "marts", root)
    return store.replace(M.kpi_leads_per_active_listing(*active_and_current(spark, data_dir)),
                         "kpi_leads_per_active_listing")


def mart_daily_leads_per_listing(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Rebuild and replace the daily leads-per-listing mart."""
    store = run_store(spark, "marts", root)
    return store.replace(M.mart_daily_leads_per_listing(*active_and_current(spark, data_dir)),
                         "mart_daily_leads_per_listing")


def replace_marts(store, active: DataFrame, current: DataFrame) -> None:
    """Write the three marts anew; published views follow."""
    store.replace(M.mart_daily_leads(active, current), "mart_daily_leads")
    store.replace(M.kpi_leads_per_active_listing(active, current), "kpi_leads_per_active_listing")
    store.replace(M.mart_daily_leads_per_listing(active, current), "mart_daily_leads_per_listing")


def publish_marts(store, active: DataFrame, current: DataFrame) -> DataFrame:
    """Replace the three marts, publish two live views and the frozen report."""
    replace_marts(store, active, current)
    store.publish_view("report_summary", "SELECT region, property_type, leads_cnt, listing_cnt FROM {kpi_leads_per_active_listing}")
    store.publish_view("report_detailed",
                       "SELECT lead_date, region, property_type, leads_cnt, active_listing_cnt FROM {mart_daily_leads_per_listing}")
    return store.replace(M.report_snapshot(store.read("kpi_leads_per_active_listing")),
                         "leads_per_active_listing_snapshot")


def publish_lead_marts(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    store = run_store(spark, "marts", root)
    return publish_marts(store, *active_and_current(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    store = run_store(spark, "marts", root)
    publish_marts(store, *active_and_current(spark, data_dir))
    return store.view("report_summary")


def report_detailed(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    store = run_store(spark, "marts", root)
    publish_marts(store, *active_and_current(spark, data_dir))
    return store.view("report_detailed")


def shared_report_views(spark: SparkSession, data_dir: str, root: str = None, cutoff=UPSERT_FROM) -> DataFrame:
    """The summary report as other sessions read it after a first and a second load.

    The views are published with the first load (leads landed before ``cutoff``) and follow the second.
    """
    store = run_store(spark, "shared-views", root)
    current = store.replace(PL.current_listing_frame(spark, data_dir), "current_listings")
    cleaned = store.replace(cleaned_leads(spark, data_dir), "cleaned_leads")
    for load, rows in (("first", cleaned.where(F.col("ingested_at") < ntz(cutoff))), ("second", cleaned)):
        fact = run_lead_load(store, rows, current, run_token=load)
        if load == "first":
            publish_active_leads(store)
            publish_marts(store, L.active_leads(fact, current), current)
        else:
            replace_marts(store, L.active_leads(fact, current), current)
        reader = TableStore(spark.newSession(), store.root)
        reader.replace(reader.view("report_summary"), f"{load}_read")
    reads = [store.read(f"{load}_read").select(
        "region", "property_type", *[(F.col(c) if load == mine else F.lit(0)).alias(f"{mine}_{name}")
                                     for mine in ("first", "second") for c, name in (("leads_cnt", "leads"), ("listing_cnt", "listings"))])
        for load in ("first", "second")]
    return reads[0].unionByName(reads[1]).groupBy("region", "property_type").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("first_leads", "first_listings", "second_leads", "second_listings")])


def report_snapshot(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    return publish_lead_marts(spark, data_dir, root)


# -- business questions ---------------------------------------------------------------

def listings_fewest_leads(spark, data_dir):
    active, current = active_and_current(spark, data_dir)
    return A.listings_fewest_leads(current, active)


def listings_most_leads(spark, data_dir):
    active, current = active_and_current(spark, data_dir)
    return A.listings_most_leads(current, active)


def leads_by_region(spark, data_dir):
    return A.leads_by_region(*active_and_current(spark, data_dir))


def leads_by_source(spark, data_dir):
    return A.leads_by_source(*active_and_current(spark, data_dir))


def leads_by_property_type(spark, data_dir):
    return A.leads_by_property_type(*active_and_current(spark, data_dir))


def time_to_first_lead(spark, data_dir, as_of=AS_OF):
    active, current = active_and_current(spark, data_dir)
    return A.time_to_first_lead(current, active, as_of)


def time_to_first_lead_quantiles(spark, data_dir, as_of=AS_OF):
    return A.time_to_first_lead_quantiles(time_to_first_lead(spark, data_dir, as_of))


def daily_lead_trend(spark, data_dir):
    active, _ = active_and_current(spark, data_dir)
    return A.daily_lead_trend(active)


def price_drop_impact(spark, data_dir):
    history = PL.stored_versions(spark, data_dir)
    fact, _ = fact_and_current(spark, data_dir, history)
    return A.price_drop_impact(H.price_drops(history), fact)


def price_drop_effect(spark, data_dir):
    """Whether price drops bring more leads than similar listings got in the same days."""
    history = PL.stored_versions(spark, data_dir)
    fact, _ = fact_and_current(spark, data_dir, history)
    return D.price_drop_effect(history, fact)


def recover_lost_leads(spark, data_dir):
    """Contacts whose listing was delisted, with live listings to offer them instead."""
    return D.recover_lost_leads(cleaned_leads(spark, data_dir), PL.stored_versions(spark, data_dir))


def kpi_movement(spark, data_dir):
    """Why the leads reported per region and type changed with each daily run."""
    store = run_store(spark, "kpi-movement")
    calendar = store.replace(H.export_calendar(cleaning.export_rows(feeds.loaded_listings(spark, data_dir))), "export_calendar")
    history = PL.history_versions(spark, data_dir, calendar=calendar)
    spans = store.replace(H.merge_versions(history, D.GROUP), "listed_groups")
    return D.kpi_movement(cleaned_leads(spark, data_dir), history, calendar, spans)


def demand_supply_index(spark, data_dir):
    active, current = active_and_current(spark, data_dir)
    return A.demand_supply_index(current, active)


def stale_listings(spark, data_dir, as_of=AS_OF):
    active, current = active_and_current(spark, data_dir)
    return A.stale_listings(current, active, as_of)


def agent_digest(spark, data_dir, as_of=AS_OF):
    """What each agent is told: their listings, the leads on them and the silent ones."""
    active, current = active_and_current(spark, data_dir)
    return A.agent_digest(current, active, as_of)


def underperforming_listings(spark, data_dir, as_of=AS_OF):
    """Current listings with fewer leads than their region, type and time live suggest."""
    history = PL.stored_versions(spark, data_dir)
    active, current = fact_and_current(spark, data_dir, history)
    return A.underperforming_listings(current, active, history, as_of)


def leads_at_contact_version(spark, data_dir):
    history = PL.stored_versions(spark, data_dir)
    fact, _ = fact_and_current(spark, data_dir, history)
    return L.leads_at_contact_version(fact, history)


def daily_demand_supply(spark, data_dir):
    store = run_store(spark, "daily-demand")
    staged = store.replace(cleaning.stage_listings_by_export(feeds.loaded_listings(spark, data_dir)), "staged_exports")
    hist = store.replace(H.build_history(staged), "listing_versions")
    supply = H.active_supply_by_export(hist, H.export_calendar(staged))
    fact, _ = fact_and_current(spark, data_dir, hist)
    demand = L.leads_at_contact_version(fact, hist).where("live_at_contact")
    return A.daily_demand_supply(supply, demand)


def approx_daily_unique_contacts(spark, data_dir):
    rows = cleaned_leads(spark, data_dir).where(
        F.col("contact_id").isNotNull() & F.col("contact_timestamp").isNotNull())
    return L.contact_day_counts(rows)


def redelivered_contacts(spark, data_dir):
    return L.redelivered_contacts(cleaned_leads(spark, data_dir))


def daily_leads_outlook(spark, data_dir):
    """How many contacts each recent day will have once late deliveries are in."""
    return L.daily_leads_outlook(cleaned_leads(spark, data_dir))


def lead_disposition(spark, data_dir):
    raw = feeds.read_feed_table(spark, data_dir, "lead_contacts")
    fact, current = fact_and_current(spark, data_dir)
    return L.lead_disposition(raw, current, fact, unreadable_time("contact_timestamp"))
