"""Cleaning, snapshot selection and deduplication of the loaded feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow import schemas as S
from propflow.functions import order_key, pick_one


def trim_spaces(c):
    """Remove leading and trailing spaces (only spaces; inner ones stay)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def clean_listings(loaded: DataFrame) -> DataFrame:
    """Normalise loaded listing rows; one output row per input row.

    Keys, city and agent are trimmed; the type is trimmed and lower-cased, the
    region trimmed and upper-cased (Unicode-aware). Source times are renamed
    and lineage is kept.
    """
    return loaded.select(
        trim_spaces("listing_id").alias("listing_id"),
        F.lower(trim_spaces("property_type")).alias("property_type"),
        trim_spaces("city").alias("city"),
        F.upper(trim_spaces("region")).alias("region"),
        F.col("price").cast(S.PRICE_TYPE).alias("price"),
        trim_spaces("agent_id").alias("agent_id"),
        F.col("created_at").alias("source_created_at"),
        F.col("updated_at").alias("source_updated_at"),
        "snapshot_ts", "ingested_at", "file_name",
    )


def clean_leads(loaded: DataFrame) -> DataFrame:
    """Trim both ids, trim and lower-case the source; keep time and lineage."""
    return loaded.select(
        trim_spaces("contact_id").alias("contact_id"),
        trim_spaces("listing_id").alias("listing_id"),
        F.lower(trim_spaces("contact_source")).alias("contact_source"),
        "contact_timestamp", "snapshot_ts", "file_name", "ingested_at",
    )


def latest_snapshot(df: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """Rows at the table-wide greatest ``ts_col`` (not the greatest per key).

    The maximum is an uncorrelated scalar subquery; on a table partitioned by
    the batch time it becomes a partition filter, so only one export is read.
    """
    return df.where(F.col(ts_col) == df.agg(F.max(ts_col)).scalar())


def staging_order(extra_first=()):
    """Row preference among copies of one listing within a batch.

    Greatest source update first (NULL last), then newest load, then file name
    ascending, then the remaining fields ascending with NULL last.
    """
    terms = [("source_updated_at", "desc", True)]
    terms += [(c, "desc", True) for c in extra_first]
    terms += [("ingested_at", "desc", True), ("file_name", "asc", True)]
    terms += [(c, "asc", True) for c in
              ["property_type", "city", "region", "price", "agent_id", "source_created_at", "snapshot_ts"]
              if c not in extra_first]
    return order_key(*terms)


def dedup_listings(cleaned: DataFrame, keys, extra_first=()) -> DataFrame:
    """One cleaned row per ``keys`` by the staging preference; NULL ids left out."""
    rows = cleaned.where(F.col("listing_id").isNotNull())
    return pick_one(rows, list(keys), staging_order(extra_first), S.STAGED_LISTING_COLUMNS)


def stage_listings(loaded: DataFrame) -> DataFrame:
    """The batch that feeds the dimension: newest export only, one row per listing."""
    return dedup_listings(latest_snapshot(clean_listings(loaded)), ["listing_id"])


def export_rows(loaded: DataFrame) -> DataFrame:
    """Cleaned rows that belong to a listing and an export, repeats kept."""
    return clean_listings(loaded).where(F.col("snapshot_ts").isNotNull() & F.col("listing_id").isNotNull())


def stage_listings_by_export(loaded: DataFrame) -> DataFrame:
    """One cleaned row per listing per batch time: the input of history building.

    Rows are partitioned by listing alone, so a history built from them needs no further shuffle or sort.
    """
    return dedup_listings(export_rows(loaded).repartition("listing_id"), ["listing_id", "snapshot_ts"])


def latest_record_per_listing(loaded: DataFrame) -> DataFrame:
    """One cleaned row per listing across all exports: newest source update wins."""
    return dedup_listings(clean_listings(loaded), ["listing_id"], extra_first=("snapshot_ts",))
