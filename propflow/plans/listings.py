"""Listing-side jobs: staging, history, the current dimension and their views.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables (``listing_snapshots.parquet`` ...), and returns a DataFrame.
Jobs that own tables take an optional ``root`` for their table store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions import ntz
from propflow import schemas as S
from propflow.operators import analytics as A
from propflow.operators import cleaning, history as H
from propflow.plans.workspace import run_store
from propflow.sources import feeds

AS_OF_VIEW = dt.datetime(2026, 4, 10, 12, 0, 0)


# -- staging ---------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded listing rows of the newest export in the whole table."""
    return cleaning.latest_snapshot(feeds.loaded_listings(spark, data_dir)).select(*S.RAW_LISTING_COLUMNS)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings(feeds.loaded_listings(spark, data_dir))


def latest_record_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_record_per_listing(feeds.loaded_listings(spark, data_dir))


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_listings(feeds.loaded_listings(spark, data_dir))


def stage_listings_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_listings_by_export(feeds.loaded_listings(spark, data_dir))


# -- history -----------------------------------------------------------------------

def history_versions(spark: SparkSession, data_dir: str, before=None, rule=H.SENTINEL, calendar=None) -> DataFrame:
    """History versions (no surrogate key) from every export, or those before ``before``.

    ``calendar`` is the ``export_calendar`` of the same exports, for callers that have stored it.
    """
    loaded = feeds.loaded_listings(spark, data_dir)
    if before is not None:
        loaded = loaded.where(F.col("snapshot_ts") < ntz(before))
    return H.build_history(cleaning.stage_listings_by_export(loaded), rule=rule,
                           calendar=H.export_calendar(cleaning.export_rows(loaded)) if calendar is None else calendar)


def stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History versions of every export, stored for jobs that read them more than once."""
    return run_store(spark, "versions").replace(history_versions(spark, data_dir), "listing_versions")


def write_history(store, versions: DataFrame, name: str = "listing_history") -> DataFrame:
    """Number versions, write them as a new table version and record the last batch time that opened or closed one."""
    keyed = H.history_with_sequence_keys(versions)
    out = store.replace(keyed, name)
    put_last_applied(store, name, out.agg(F.max(F.greatest("effective_from", "effective_to"))).first()[0])
    return out


def put_last_applied(store, name: str, ts) -> None:
    """Record the last applied batch time as zone-free ISO text."""
    store.put_state(f"{name}_last_applied", {"last_applied": ts.isoformat(sep=" ") if ts else ""})


def get_last_applied(store, name: str):
    state = store.get_state(f"{name}_last_applied")
    if not state or not state["last_applied"]:
        return None
    return dt.datetime.fromisoformat(state["last_applied"])


def listing_history_backfill(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Full type-2 history from every export, built in one job and stored."""
    store = run_store(spark, "history", root)
    return write_history(store, history_versions(spark, data_dir))


def current_listings(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """The active-listing dimension after all exports; replaces its table."""
    store = run_store(spark, "current", root)
    return store.replace(H.current_listings(history_versions(spark, data_dir)), "current_listings")


def current_listing_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings as a DataFrame, for jobs that only read them."""
    return H.current_listings(history_versions(spark, data_dir))


def listing_as_of(spark: SparkSession, data_dir: str, at=AS_OF_VIEW) -> DataFrame:
    return H.listing_as_of(history_versions(spark, data_dir), at)


def listing_lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.lifecycle_summary(history_versions(spark, data_dir))


def daily_active_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = cleaning.export_rows(feeds.loaded_listings(spark, data_dir))
    return H.active_supply_by_export(history_versions(spark, data_dir), H.export_calendar(exports))


def listing_price_history_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and spread of asking prices at each export, to follow the market over time."""
    store = run_store(spark, "price-history")
    staged = store.replace(cleaning.stage_listings_by_export(feeds.loaded_listings(spark, data_dir)), "staged_exports")
    return A.price_history_by_region(H.build_history(staged), H.export_calendar(staged))


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_alerts(history_versions(spark, data_dir))


def detect_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions (all exports but the newest) against the newest staged export."""
    loaded = feeds.loaded_listings(spark, data_dir)
    staged = cleaning.stage_listings_by_export(loaded)
    newest = staged.agg(F.max("snapshot_ts")).scalar()
    prior = H.build_history(staged.where(F.col("snapshot_ts") < newest))
    batch = cleaning.stage_listings(loaded)
    return H.detect_changes(prior, batch).select("listing_id", "change")


def export_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = feeds.loaded_listings(spark, data_dir)
    labels = H.export_changes(cleaning.stage_listings_by_export(loaded), calendar=H.export_calendar(cleaning.export_rows(loaded)))
    return labels.groupBy("batch_ts").agg(
        *[F.count_if(F.col("change") == k).cast("bigint").alias(f"{k}_listings")
          for k in ["new", "changed", "unchanged", "missing"]]
    ).orderBy("batch_ts")


# -- incremental steps ------------------------------------------------------------

def apply_next_export_to_store(store, staged_export: DataFrame, batch_ts, name: str = "listing_history",
                               rule=H.SENTINEL, keys="sequence") -> DataFrame:
    """Apply one staged export to the stored history, as a new table version.

    Replaying the last applied export changes nothing; an older one is refused.
    """
    last = get_last_applied(store, name)
    current = store.read(name)
    if last is not None and batch_ts == last:
        return current
    if last is not None and batch_ts < last:
        raise ValueError(f"export {batch_ts} is older than the last applied {last}")
    H.require_keys(staged_export)
    if current is None:
        current = staged_export.sparkSession.createDataFrame([], history_schema(keys))
    nxt = H.apply_export(current, staged_export, batch_ts, rule=rule, keys=keys)
    out = store.replace(nxt, name)
    put_last_applied(store, name, batch_ts)
    return out


def history_schema(keys="sequence"):
    """Schema of the stored history (sequence or hash surrogate keys)."""
    ts = T.TimestampNTZType()
    sk = T.LongType() if keys == "sequence" else T.StringType()
    fields = [("listing_sk", sk), ("listing_id", T.StringType()), ("property_type", T.StringType()),
              ("city", T.StringType()), ("region", T.StringType()), ("price", S.PRICE_TYPE),
              ("agent_id", T.StringType()), ("source_created_at", ts), ("source_updated_at", ts),
              ("effective_from", ts), ("effective_to", ts), ("is_current", T.BooleanType()),
              ("is_active", T.BooleanType()), ("batch_ts", ts), ("file_name", T.StringType()),
              ("ingested_at", ts)]
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NEXT_EXPORT_FROM = dt.datetime(2026, 4, 15)


def apply_next_export(spark: SparkSession, data_dir: str, root: str = None,
                      cutoff=NEXT_EXPORT_FROM) -> DataFrame:
    """Store the history of exports before ``cutoff``, then apply the first export at or after it."""
    store = run_store(spark, "next-export", root)
    staged = cleaning.stage_listings_by_export(feeds.loaded_listings(spark, data_dir))
    cut = ntz(cutoff)
    if store.read("listing_history") is None:
        write_history(store, H.build_history(staged.where(F.col("snapshot_ts") < cut)))
    t = staged.where(F.col("snapshot_ts") >= cut).agg(F.min("snapshot_ts")).first()[0]
    if t is None:
        return store.read("listing_history")
    export = staged.where(F.col("snapshot_ts") == ntz(t))
    return apply_next_export_to_store(store, export, t)


def refresh_listing_dimension(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """One run of the listings flow: newest export only, applied to an empty history."""
    store = run_store(spark, "refresh", root)
    loaded = feeds.loaded_listings(spark, data_dir)
    cleaned = cleaning.clean_listings(loaded)
    newest_rows = cleaning.latest_snapshot(cleaned)
    H.require_keys(newest_rows)
    batch = cleaning.dedup_listings(newest_rows, ["listing_id"])
    t = batch.agg(F.max("snapshot_ts")).first()[0]
    hist = apply_next_export_to_store(store, batch, t)
    return store.replace(H.current_listings(hist), "current_listings")


# -- model flow --------------------------------------------------------------------

def model_flow_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-flow history: NULL-safe check snapshot per export, hashed keys."""
    return H.with_hash_key(history_versions(spark, data_dir, rule=H.NULL_SAFE)).select(*S.HISTORY_COLUMNS)


def open_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.open_listings(model_flow_dimension(spark, data_dir))


def flow_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions on which the script flow and the model flow disagree, to check logic moved between them."""
    store = run_store(spark, "parity")
    staged = store.replace(cleaning.stage_listings_by_export(feeds.loaded_listings(spark, data_dir)), "staged_exports")
    found = H.compare_histories(H.build_history(staged), H.build_history(staged, rule=H.NULL_SAFE))
    finding = F.when(F.col("r").isNull(), "script_only").when(F.col("l").isNull(), "model_only").otherwise("differs")
    return found.select("listing_id", "effective_from", finding.alias("finding"), "differing")


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listings of each type stay on the market, live ones counted fairly."""
    exports = cleaning.export_rows(feeds.loaded_listings(spark, data_dir))
    return A.time_on_market(history_versions(spark, data_dir), exports.agg(F.max("snapshot_ts")).scalar())
