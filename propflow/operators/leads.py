"""Lead routing: validation against current listings, delivery choice,
fact upsert, quarantine, and reconciliation of raw rows with their fate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow import schemas as S
from propflow.functions import batch_time_from_name, iso_datetime


def delivery_order():
    """Preference among deliveries of one contact (largest wins).

    Newest batch time, then newest load, then greatest contact time, then
    greatest source; NULLs lose to values.
    """
    return F.struct("snapshot_ts", "ingested_at", "contact_timestamp", "contact_source", "listing_id", "file_name")


def valid_leads(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Cleaned leads with a contact id whose listing is current, repeats kept.

    A semi join on the listing key: Spark broadcasts the current listings only
    when adaptive execution measures them below its broadcast threshold, and
    otherwise shuffles both sides (splitting the hot listing's partition).
    """
    keys = current.select("listing_id")
    return cleaned.where(F.col("contact_id").isNotNull()).join(keys, "listing_id", "left_semi") \
        .select(*S.FACT_COLUMNS)


def orphan_leads(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Cleaned leads whose listing is NULL or not current, whatever their contact id."""
    keys = current.select("listing_id")
    return cleaned.join(keys, "listing_id", "left_anti").select(*S.FACT_COLUMNS)


def quarantine_rows(cleaned: DataFrame, current: DataFrame, existing: DataFrame = None) -> DataFrame:
    """Distinct orphan rows tagged ``LISTING_NOT_FOUND``, minus rows already stored."""
    rows = orphan_leads(cleaned, current).distinct().withColumn(
        "quarantine_reason", F.lit(S.LISTING_NOT_FOUND))
    if existing is not None:
        rows = rows.join(existing.select(*S.QUARANTINE_COLUMNS),
                         [rows[c].eqNullSafe(existing[c]) for c in S.QUARANTINE_COLUMNS], "left_anti")
    return rows.select(*S.QUARANTINE_COLUMNS)


def latest_delivery(valid: DataFrame, *first: str) -> DataFrame:
    """One row per contact id: the preferred delivery (map-side partial aggregate).

    The greatest of the columns ``first``, if given, decides before the preference. The
    preference holds every other column of a row, so rows are shuffled and sorted without a second copy.
    """
    best = F.max(F.struct(*first, delivery_order().alias("delivery"))).alias("best")
    return valid.groupBy("contact_id").agg(best).select("contact_id", "best.delivery.*").select(*S.FACT_COLUMNS)


def upsert(target: DataFrame, source: DataFrame, key: str = "contact_id") -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``: matches take the source row,
    new keys are inserted, nothing is deleted. ``source`` has one row per key."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.select(*S.FACT_COLUMNS).unionByName(source.select(*S.FACT_COLUMNS))


def active_leads(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Fact rows whose listing is still current, columns unchanged."""
    return fact.join(current.select("listing_id"), "listing_id", "left_semi").select(*S.FACT_COLUMNS)


def required_null_counts(df: DataFrame, required=S.FACT_REQUIRED) -> DataFrame:
    """One row per required column with the number of NULL rows (one aggregate)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'{c}', `{c}`" for c in required)
    return agg.selectExpr(f"stack({len(required)}, {stack}) as (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("bigint"))


def check_required(df: DataFrame, required=S.FACT_REQUIRED) -> None:
    """Raise when a required column holds NULL; used before every fact write."""
    counts = required_null_counts(df, required).where(F.col("null_rows") > 0).collect()
    if counts:
        detail = ", ".join(f"{r['column_name']}={r['null_rows']}" for r in counts)
        raise ValueError(f"NULL in required columns ({detail}); the fact was not changed")


def redelivered_contacts(cleaned: DataFrame) -> DataFrame:
    """Contacts delivered more than once: deliveries, files, disagreement, load span."""
    rows = cleaned.where(F.col("contact_id").isNotNull())
    sig = F.struct("listing_id", "contact_source", "contact_timestamp")
    agg = rows.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.min(sig).alias("_lo"), F.max(sig).alias("_hi"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    # Struct comparison is NULL-safe field by field, so min == max exactly
    # when every delivery agrees (NULL differs from a value).
    conflicting = ~(F.col("_lo").eqNullSafe(F.col("_hi")))
    return agg.where(F.col("deliveries") > 1).select(
        "contact_id", F.col("deliveries").cast("bigint"), F.col("files").cast("bigint"),
        conflicting.alias("conflicting"), "first_ingested_at", "last_ingested_at",
    )


def leads_at_contact_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to each fact row the listing version live at the contact time.

    Equi-join on the listing with the validity range as a join condition; a
    left join keeps leads no version covers. Versions of a listing never
    overlap, so at most one matches. Adaptive execution splits the hot
    listing's lead partition (the left side of a left join may be split).
    """
    v = history.select(
        F.col("listing_id").alias("_lid"), "effective_from", F.col("effective_to").alias("_to"),
        "region", "property_type", "price",
    )
    cond = (
        (F.col("listing_id") == F.col("_lid"))
        & (F.col("effective_from") <= F.col("contact_timestamp"))
        & (F.col("_to").isNull() | (F.col("contact_timestamp") < F.col("_to")))
    )
    j = fact.select("contact_id", "listing_id", "contact_timestamp").join(v, cond, "left")
    return j.select(
        "contact_id", "listing_id", "contact_timestamp", "effective_from", "region",
        "property_type", "price", F.col("_lid").isNotNull().alias("live_at_contact"),
    )


def lead_disposition(raw: DataFrame, current: DataFrame, fact: DataFrame, unreadable) -> DataFrame:
    """Where each raw lead row ended: skipped, quarantined, dropped, accepted or superseded.

    ``raw`` is the landed text table, ``unreadable`` a Column marking rows a
    load skips. Rows are matched to the fact by their cleaned values and
    lineage, so identical copies of the kept row are all accepted.
    """
    cid = F.trim(F.col("contact_id"))
    lid = F.trim(F.col("listing_id"))
    src = F.lower(F.trim(F.col("contact_source")))
    tagged = raw.withColumn("_skip", unreadable).withColumn("_cid", cid).withColumn("_lid", lid) \
        .withColumn("_src", src).withColumn("_ts", iso_datetime("contact_timestamp")) \
        .withColumn("_snap", batch_time_from_name(F.col("file_name")))
    cur = current.select(F.col("listing_id").alias("_cur"))
    tagged = tagged.join(cur, F.col("_lid") == F.col("_cur"), "left")
    kept = fact.select(
        F.col("contact_id").alias("_k_cid"), F.col("listing_id").alias("_k_lid"),
        F.col("contact_source").alias("_k_src"), F.col("contact_timestamp").alias("_k_ts"),
        F.col("snapshot_ts").alias("_k_snap"), F.col("file_name").alias("_k_file"),
        F.col("ingested_at").alias("_k_ing"),
    )
    match = (
        (F.col("_cid") == F.col("_k_cid")) & F.col("_lid").eqNullSafe(F.col("_k_lid"))
        & F.col("_src").eqNullSafe(F.col("_k_src")) & F.col("_ts").eqNullSafe(F.col("_k_ts"))
        & F.col("_snap").eqNullSafe(F.col("_k_snap")) & F.col("file_name").eqNullSafe(F.col("_k_file"))
        & F.col("ingested_at").eqNullSafe(F.col("_k_ing"))
    )
    tagged = tagged.join(kept, match, "left")
    disposition = (
        F.when(F.col("_skip"), "skipped")
        .when(F.col("_lid").isNull() | F.col("_cur").isNull(), "quarantined")
        .when(F.col("_cid").isNull(), "dropped")
        .when(F.col("_k_cid").isNotNull(), "accepted")
        .otherwise("superseded")
    )
    return tagged.select(*[c for c in raw.columns], disposition.alias("disposition"))


def contact_day_counts(fact_rows: DataFrame) -> DataFrame:
    """Approximate distinct contacts per day and source (HyperLogLog++ sketch)."""
    return fact_rows.groupBy(
        F.to_date("contact_timestamp").alias("lead_date"), "contact_source"
    ).agg(F.approx_count_distinct("contact_id", rsd=0.01).cast("double").alias("est_contacts"))


def daily_leads_outlook(cleaned: DataFrame) -> DataFrame:
    """Contacts of each day so far, and how many to expect once late deliveries are in (chain ladder).

    A contact counts by its first delivery. Older days tell by how much the
    count of a day still grows from one day after it to the next; a recent day
    is expected to grow by the factors of all ages that it has yet to reach.
    Contacts loaded on the last, unfinished day and days before the first load are left out.
    """
    rows = cleaned.where("contact_id is not null and contact_timestamp is not null")
    first = rows.groupBy("contact_id").agg(F.min(F.struct("ingested_at", "contact_timestamp")).alias("first")).select(
        F.to_date("first.ingested_at").alias("loaded"), F.to_date("first.contact_timestamp").alias("lead_date"))
    # From here on there is one row for each day and delay.
    counts = first.groupBy("lead_date", "loaded").count()
    span = rows.agg(F.to_date(F.min("ingested_at")).alias("first_day"), F.date_sub(F.to_date(F.max("ingested_at")), 1).alias("last_day"))
    counts = counts.join(F.broadcast(span), (F.col("loaded") <= F.col("last_day")) & F.col("lead_date").between(F.col("first_day"), F.col("last_day"))).select(
        "lead_date", F.greatest(F.datediff("loaded", "lead_date"), F.lit(0)).alias("delay"),
        F.datediff("last_day", "lead_date").alias("age"), "count")
    days = counts.groupBy("lead_date", "age").agg(F.sum("count").alias("leads_so_far"))
    # A count with delay d is part of growth k for k from d to its day's age; from d + 1 on it was there one day before, too.
    steps = counts.where("age > 0").withColumn("k", F.explode(F.sequence(F.greatest("delay", F.lit(1)), "age")))
    growth = steps.groupBy("k").agg(F.sum("count").alias("upto"),
                                    F.sum(F.when(F.col("delay") < F.col("k"), F.col("count")).otherwise(0)).alias("before")).select(
        "k", F.when(F.col("before") > 0, F.col("upto") / F.col("before")).otherwise(1.0).alias("growth"))
    factors = F.aggregate(F.array_sort(F.collect_list(F.struct("k", "growth"))), F.lit(1.0), lambda total, x: total * F.coalesce(x["growth"], F.lit(1.0)))
    return days.join(growth, F.col("k") > F.col("age"), "left").groupBy("lead_date", "leads_so_far").agg(factors.alias("factor")).select(
        "lead_date", "leads_so_far", (F.col("leads_so_far") * F.col("factor")).alias("expected_leads"))
