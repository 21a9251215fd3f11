"""Type-2 listing history: change detection, whole-history builds and
incremental steps, surrogate keys and point-in-time views.

Two equality rules exist. The script flow ("sentinel") treats NULL text as ''
and a NULL price as -1, so NULL against '' is no change, and a superseded
version stays ``is_active``. The model flow ("null_safe") compares with
NULL-safe equality (NULL equals only NULL) and sets ``is_active`` equal to
``is_current``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions import ntz
from propflow import schemas as S

SENTINEL = "sentinel"
NULL_SAFE = "null_safe"


def _sentinel(c: str, side: Column) -> Column:
    return F.coalesce(side, F.lit(-1).cast(S.PRICE_TYPE)) if c == "price" else F.coalesce(side, F.lit(""))


def differs(a, b, tracked=S.TRACKED, rule: str = SENTINEL) -> Column:
    """True when any tracked column differs between two row accessors.

    ``a`` and ``b`` map a column name to a Column (for example two struct
    columns or two join sides).
    """
    out = F.lit(False)
    for c in tracked:
        if rule == SENTINEL:
            d = _sentinel(c, a(c)) != _sentinel(c, b(c))
        else:
            d = ~a(c).eqNullSafe(b(c))
        out = out | d
    return out


def export_calendar(batches: DataFrame, ts: str = "snapshot_ts") -> DataFrame:
    """Distinct export times with the previous and the next export time.

    One row per export, so its size is set by the feed schedule (one export a
    day), not by the data volume; ordering it in one partition is cheap and it
    is broadcast to the joins that use it.
    """
    cal = batches.select(F.col(ts).alias("batch_ts")).where(F.col("batch_ts").isNotNull()).distinct()
    w = Window.orderBy("batch_ts")
    return cal.select(
        "batch_ts",
        F.lag("batch_ts").over(w).alias("prev_batch_ts"),
        F.lead("batch_ts").over(w).alias("next_batch_ts"),
    )


def build_history(staged: DataFrame, tracked=S.TRACKED, rule: str = SENTINEL,
                  key: str = S.LISTING_KEY, calendar: DataFrame = None) -> DataFrame:
    """Whole type-2 history from every export, in one job (no listing_sk yet).

    ``staged`` holds one row per listing per export (``snapshot_ts``). The
    result equals applying the exports one by one in batch-time order:

    1. a row opens a version when the listing was absent from the previous
       export or a tracked value changed;
    2. a version takes its values and lineage from its opening row;
    3. it ends at the export after its last row (open if there is none), and
       stays active only when the listing is present in that export.

    All windows are partitioned by the listing key and sorted by export, so
    the job shuffles and sorts the staged rows once. ``calendar`` is
    the ``export_calendar`` of the same exports, for callers that can get it
    from rows that are not deduplicated yet.
    """
    cal = export_calendar(staged) if calendar is None else calendar
    rows = staged.join(F.broadcast(cal), staged.snapshot_ts == cal.batch_ts).drop("batch_ts")
    w = Window.partitionBy(key).orderBy("snapshot_ts")
    prev = F.lag(F.struct(*[F.col(c) for c in tracked + ["snapshot_ts"]])).over(w)
    rows = rows.withColumn("_prev", prev).withColumn("_next_ts", F.lead("snapshot_ts").over(w))
    changed = differs(lambda c: F.col("_prev")[c], lambda c: F.col(c), tracked, rule)
    start = (
        F.col("_prev").isNull()
        | ~F.col("_prev.snapshot_ts").eqNullSafe(F.col("prev_batch_ts"))
        | changed
    )
    present_next = F.col("_next_ts").isNotNull() & (F.col("_next_ts") == F.col("next_batch_ts"))
    close = F.struct(F.col("next_batch_ts").alias("end"), present_next.alias("present"))
    # A version is known by its first and its last row; the first takes the end from the last.
    rows = rows.withColumn("_start", start)
    rows = rows.withColumn("_last", F.coalesce(F.lead("_start").over(w), F.lit(True))).where("_start or _last")
    versions = rows.withColumn("_close", F.when(F.col("_last"), close).otherwise(F.lead(close).over(w))).where("_start")
    is_current = F.col("_close.end").isNull()
    if rule == SENTINEL:
        is_active = is_current | F.col("_close.present")
    else:
        is_active = is_current
    return versions.select(
        key, *S.TRACKED, "source_created_at", "source_updated_at",
        F.col("snapshot_ts").alias("effective_from"),
        F.col("_close.end").alias("effective_to"),
        is_current.alias("is_current"),
        is_active.alias("is_active"),
        F.col("snapshot_ts").alias("batch_ts"),
        "file_name", "ingested_at",
    )


def with_sequence_key(df: DataFrame, order_cols, name: str = "listing_sk", start: int = 0) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start``) in ``order_cols`` order, in parallel.

    A global ``row_number`` would run in one task. Instead the rows are range
    partitioned and sorted, each row gets its position within its partition,
    the rows are checkpointed so positions stay fixed, and each partition adds
    the row counts of the partitions before it (a table with one row per
    partition). ``order_cols`` must order the rows totally.
    """
    shift = 33  # monotonically_increasing_id puts the partition id above bit 33
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), shift))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), shift)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + pos + F.lit(start + 1)).cast("bigint")
    )
    return out.drop("_mid", "_part", "_offset")


def with_hash_key(df: DataFrame, name: str = "listing_sk", key: str = S.LISTING_KEY,
                  ts: str = "effective_from") -> DataFrame:
    """Deterministic surrogate key: lower-case hex MD5 of ``key-yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    # The cast of a zone-free time drops trailing zeros but never asks for a session time zone.
    plain = F.col(ts).cast("string")
    micros = F.concat(F.substring(plain, 1, 19), F.lit("."), F.rpad(F.substring(plain, 21, 6), 6, "0"))
    text = F.concat_ws("-", F.coalesce(F.col(key), F.lit("")), F.coalesce(micros, F.lit("")))
    return df.withColumn(name, F.md5(text))


def history_with_sequence_keys(versions: DataFrame, start: int = 0) -> DataFrame:
    """Number versions by ``effective_from`` then listing id, in history column order."""
    keyed = with_sequence_key(versions, ["effective_from", S.LISTING_KEY], "listing_sk", start)
    return keyed.select(*S.HISTORY_COLUMNS)


def require_keys(df: DataFrame, key: str = S.LISTING_KEY) -> None:
    """Fail when any row has a NULL key (a single count aggregate)."""
    bad = df.where(F.col(key).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"NULL {key} in the listing batch; nothing was written")


# -- incremental steps -----------------------------------------------------------

def detect_changes(history: DataFrame, batch: DataFrame, tracked=S.TRACKED,
                   rule: str = SENTINEL, key: str = S.LISTING_KEY) -> DataFrame:
    """Label each listing with an open version or in the batch.

    ``new``: in the batch without an open version; ``missing``: open but absent;
    ``changed``: a tracked value differs; else ``unchanged``. Returns the key,
    the label and both sides (``h`` and ``b`` structs) for the apply step.
    """
    open_rows = history.where(F.col("effective_to").isNull())
    h = open_rows.select(key, F.struct(*[F.col(c) for c in open_rows.columns if c != key]).alias("h"))
    b = batch.select(key, F.struct(*[F.col(c) for c in batch.columns if c != key]).alias("b"))
    j = h.join(b, key, "full_outer")
    change = (
        F.when(F.col("h").isNull(), "new")
        .when(F.col("b").isNull(), "missing")
        .when(differs(lambda c: F.col("h")[c], lambda c: F.col("b")[c], tracked, rule), "changed")
        .otherwise("unchanged")
    )
    return j.withColumn("change", change)


def apply_export(history: DataFrame, batch: DataFrame, batch_ts, tracked=S.TRACKED,
                 rule: str = SENTINEL, key: str = S.LISTING_KEY, keys: str = "sequence") -> DataFrame:
    """One history step: close changed and missing versions, open new ones.

    ``history`` has the history columns (may be empty), ``batch`` the staged
    export stamped ``batch_ts``. Closed and unchanged versions pass through.
    New versions are numbered after the stored maximum ``listing_sk`` in
    listing-id order (``keys="sequence"``) or get hash keys (``keys="hash"``).
    """
    ts = ntz(batch_ts)
    changes = detect_changes(history, batch, tracked, rule, key)
    closed_versions = history.where(F.col("effective_to").isNotNull())

    touched = changes.where(F.col("h").isNotNull())

    def h(c):
        return F.col("h")[c]

    closing = F.col("change").isin("changed", "missing")
    kept_open = touched.select(
        F.col("h.listing_sk").alias("listing_sk"), F.col(key),
        *[h(c).alias(c) for c in S.TRACKED + ["source_created_at", "source_updated_at", "effective_from"]],
        F.when(closing, ts).otherwise(h("effective_to")).alias("effective_to"),
        F.when(closing, F.lit(False)).otherwise(h("is_current")).alias("is_current"),
        (F.when(F.col("change") == "missing", F.lit(False))
         .when(closing, F.lit(rule == SENTINEL))
         .otherwise(h("is_active"))).alias("is_active"),
        *[h(c).alias(c) for c in ["batch_ts", "file_name", "ingested_at"]],
    )
    opening = changes.where(F.col("change").isin("new", "changed")).select(
        F.col(key),
        *[F.col("b")[c].alias(c) for c in S.TRACKED + ["source_created_at", "source_updated_at"]],
        ts.alias("effective_from"), F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(True).alias("is_current"), F.lit(True).alias("is_active"), ts.alias("batch_ts"),
        F.col("b.file_name").alias("file_name"), F.col("b.ingested_at").alias("ingested_at"),
    )
    if keys == "hash":
        opened = with_hash_key(opening).select(*history.columns)
    else:
        top = history.agg(F.max("listing_sk")).first()[0] or 0
        opened = with_sequence_key(opening, [key], "listing_sk", int(top)).select(*history.columns)
    return (
        closed_versions.select(*history.columns)
        .unionByName(kept_open.select(*history.columns))
        .unionByName(opened)
    )


def compare_histories(left: DataFrame, right: DataFrame) -> DataFrame:
    """Versions on which two histories disagree, matched by listing and start.

    Returns the key, both sides (``l`` and ``r`` structs, NULL where a side lacks the
    version) and ``differing``, the names of the columns that differ in
    alphabetical order (empty for one-sided versions). Surrogate keys are not compared.
    """
    key = ["listing_id", "effective_from"]
    rest = sorted(set(S.HISTORY_COLUMNS) - {*key, "listing_sk"})
    both = left.select(*key, F.struct(*rest).alias("l")).join(right.select(*key, F.struct(*rest).alias("r")), key, "full_outer")
    names = F.array_compact(F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in rest]))
    matched = F.col("l").isNotNull() & F.col("r").isNotNull()
    out = both.withColumn("differing", F.when(matched, names).otherwise(F.array().cast("array<string>")))
    return out.where(~matched | (F.size("differing") > 0))


# -- views over the history --------------------------------------------------------

def history_known_at(history: DataFrame, at) -> DataFrame:
    """The history table as it stood after the export of time ``at``: later steps undone."""
    t = ntz(at)
    still_open = F.col("effective_to").isNull() | (F.col("effective_to") > t)
    return history.where(F.col("effective_from") <= t).withColumns({
        "effective_to": F.when(~still_open, F.col("effective_to")),
        "is_current": F.col("is_current") | still_open,
        "is_active": F.col("is_active") | still_open,
    })


def current_listings(history: DataFrame) -> DataFrame:
    """Open, active versions: one row per listing present in the newest export."""
    return history.where(F.col("is_current") & F.col("is_active")).select(
        "listing_id", *S.TRACKED, "source_created_at", "source_updated_at",
        F.col("effective_from").alias("active_from"), F.col("batch_ts").alias("snapshot_ts"),
    )


def open_listings(dimension: DataFrame) -> DataFrame:
    """Model-flow twin of ``current_listings``: versions with no end."""
    return dimension.where(F.col("effective_to").isNull()).select(
        "listing_id", *S.TRACKED, "source_created_at", "source_updated_at",
        F.col("effective_from").alias("active_from"), "batch_ts",
    )


def live_at(history: DataFrame, at) -> DataFrame:
    """Versions live at instant ``at`` (half-open ranges, NULL end is open)."""
    t = ntz(at)
    return history.where(
        (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (t < F.col("effective_to")))
    )


def listing_as_of(history: DataFrame, at) -> DataFrame:
    """The version of each listing that was live at ``at``."""
    return live_at(history, at).select(
        "listing_id", *S.TRACKED, "effective_from", "effective_to"
    )


def lifecycle_summary(history: DataFrame) -> DataFrame:
    """Per listing: first/last version start, versions, delistings, price changes, live."""
    w = Window.partitionBy("listing_id").orderBy("effective_from")
    prev = F.lag(F.struct("price")).over(w)
    flagged = history.withColumn(
        "_price_change", (prev.isNotNull() & ~prev["price"].eqNullSafe(F.col("price"))).cast("int")
    )
    return flagged.groupBy("listing_id").agg(
        F.min("effective_from").alias("first_from"),
        F.max("effective_from").alias("last_from"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(~F.col("is_active")).alias("delistings"),
        F.sum("_price_change").cast("bigint").alias("price_changes"),
        F.bool_or(F.col("is_current") & F.col("is_active")).alias("live"),
    )


def merge_versions(history: DataFrame, same=()) -> DataFrame:
    """(listing_id, *same, live_from, live_to): spans without a break in which the columns ``same`` kept their values.

    NULL equals NULL. Without ``same`` these are the spans in which a listing was live at all.
    """
    w = Window.partitionBy("listing_id").orderBy("effective_from")
    before = F.lag(F.struct("effective_to", *same)).over(w)
    goes_on = before.eqNullSafe(F.struct(F.col("effective_from").alias("effective_to"), *same))
    rows = history.withColumn("_starts", ~goes_on).withColumn("_span", F.count_if("_starts").over(w))
    return rows.groupBy("listing_id", "_span", *same).agg(
        F.min("effective_from").alias("live_from"), F.max_by("effective_to", "effective_from").alias("live_to")).drop("_span")


def active_supply_by_export(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Versions live at each export time, counted per region and type.

    Versions start and end only at export times, so the live count of a group
    changes only there: +1 at ``effective_from``, -1 at ``effective_to``. The
    deltas are aggregated per (region, type, time) with a map-side partial
    aggregate, which leaves one row per group and change time whatever the
    data volume. A running sum gives the count from each change time until the
    group's next one, and the (broadcast) export calendar fans it out to every
    export time in that span.
    """
    starts = history.select("region", "property_type", F.col("effective_from").alias("t"),
                            F.lit(1).alias("d"))
    ends = history.where(F.col("effective_to").isNotNull()).select(
        "region", "property_type", F.col("effective_to").alias("t"), F.lit(-1).alias("d"))
    deltas = starts.unionByName(ends).groupBy("region", "property_type", "t").agg(
        F.sum("d").alias("d"))
    w = Window.partitionBy("region", "property_type").orderBy("t")
    spans = deltas.select(
        "region", "property_type", "t",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.lead("t").over(w).alias("t_next"),
    ).where(F.col("n") > 0)
    cal = calendar.select(F.col("batch_ts"))
    live = spans.join(
        F.broadcast(cal),
        (F.col("batch_ts") >= F.col("t")) & (F.col("t_next").isNull() | (F.col("batch_ts") < F.col("t_next"))),
    )
    return live.select("batch_ts", "region", "property_type",
                       F.col("n").cast("bigint").alias("active_listings"))


def price_alerts(history: DataFrame) -> DataFrame:
    """Every version with its previous price, the difference and an alert label."""
    w = Window.partitionBy("listing_id").orderBy("effective_from")
    prev = F.lag("price").over(w)
    df = history.select("listing_id", F.col("effective_from").alias("change_ts"),
                        F.col("price").alias("actual_price"), prev.alias("previous_price"))
    diff = (F.col("actual_price") - F.col("previous_price")).cast(S.PRICE_TYPE)
    alert = (
        F.when(F.col("actual_price") < F.col("previous_price"), "DECREASED")
        .when(F.col("actual_price") > F.col("previous_price"), "INCREASED")
        .otherwise("UNCHANGED")
    )
    return df.withColumn("diff_price", diff).withColumn("price_alert", alert).orderBy(
        F.col("change_ts").desc(), F.col("listing_id")
    )


def price_drops(history: DataFrame) -> DataFrame:
    """Versions whose price is below the previous version's price (both known)."""
    w = Window.partitionBy("listing_id").orderBy("effective_from")
    prev = F.lag("price").over(w)
    return (
        history.select("listing_id", F.col("effective_from").alias("change_ts"), "price",
                       prev.alias("_prev"))
        .where(F.col("_prev").isNotNull() & F.col("price").isNotNull() & (F.col("price") < F.col("_prev")))
        .select("listing_id", "change_ts")
    )


def export_changes(staged: DataFrame, tracked=S.TRACKED, rule: str = SENTINEL,
                   key: str = S.LISTING_KEY, calendar: DataFrame = None) -> DataFrame:
    """Each export's change labels against the history before it, in one job.

    A listing row at export t is ``new`` when the listing had no open version
    (absent from the previous export), ``changed``/``unchanged`` by comparing
    with its row in the previous export, and a listing present in the previous
    export but not in t is ``missing`` at t. Same partitioning and ``calendar`` as the
    history; each listing row is looked at once, for both exports that it tells of.
    """
    cal = export_calendar(staged) if calendar is None else calendar
    rows = staged.join(F.broadcast(cal), staged.snapshot_ts == cal.batch_ts).drop("batch_ts")
    w = Window.partitionBy(key).orderBy("snapshot_ts")
    prev = F.lag(F.struct(*[F.col(c) for c in tracked + ["snapshot_ts"]])).over(w)
    rows = rows.withColumn("_prev", prev).withColumn("_next_ts", F.lead("snapshot_ts").over(w))
    present_before = F.col("_prev").isNotNull() & F.col("_prev.snapshot_ts").eqNullSafe(F.col("prev_batch_ts"))
    label = (
        F.when(~present_before, "new")
        .when(differs(lambda c: F.col("_prev")[c], lambda c: F.col(c), tracked, rule), "changed")
        .otherwise("unchanged")
    )
    present = F.struct(F.col("snapshot_ts").alias("batch_ts"), label.alias("change"))
    missing = F.struct(F.col("next_batch_ts").alias("batch_ts"), F.lit("missing").alias("change"))
    gone = F.col("next_batch_ts").isNotNull() & ~F.col("_next_ts").eqNullSafe(F.col("next_batch_ts"))
    return rows.select(key, F.inline(F.when(gone, F.array(present, missing)).otherwise(F.array(present))))
