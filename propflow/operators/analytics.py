"""The marketplace's business questions over current listings and leads.

Lead-side inputs are reduced per listing (a partial aggregate that Spark
combines on the map side) before they meet the listing dimension, so the hot
listing never sends its leads through a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions import day_boundaries, hour_boundaries, ntz, round_half_away, safe_ratio, seconds_between


def _leads_per_listing(active: DataFrame) -> DataFrame:
    return active.groupBy("listing_id").agg(F.count("contact_id").alias("leads_cnt"))


def listing_lead_counts(current: DataFrame, active: DataFrame) -> DataFrame:
    """Every current listing with its active lead count, zero included."""
    counts = _leads_per_listing(active)
    return current.select("listing_id").join(counts, "listing_id", "left").select(
        "listing_id", F.coalesce(F.col("leads_cnt"), F.lit(0)).cast("bigint").alias("leads_cnt"))


def listings_fewest_leads(current: DataFrame, active: DataFrame) -> DataFrame:
    """Least-contacted current listings first (ties by listing id)."""
    return listing_lead_counts(current, active).orderBy("leads_cnt", "listing_id")


def listings_most_leads(current: DataFrame, active: DataFrame) -> DataFrame:
    """Most-contacted current listings first (ties by listing id)."""
    return listing_lead_counts(current, active).orderBy(F.col("leads_cnt").desc(), "listing_id")


def _by_listing_attr(active: DataFrame, current: DataFrame, attr: str) -> DataFrame:
    counts = _leads_per_listing(active)
    return counts.join(current.select("listing_id", attr), "listing_id").groupBy(attr).agg(
        F.sum("leads_cnt").cast("bigint").alias("leads_cnt"))


def leads_by_region(active: DataFrame, current: DataFrame) -> DataFrame:
    """Active leads per region (regions without leads are absent)."""
    return _by_listing_attr(active, current, "region").where(F.col("leads_cnt") > 0)


def leads_by_property_type(active: DataFrame, current: DataFrame) -> DataFrame:
    """Active leads per property type, highest first."""
    return _by_listing_attr(active, current, "property_type").where(F.col("leads_cnt") > 0) \
        .orderBy(F.col("leads_cnt").desc(), F.col("property_type").asc_nulls_last())


def leads_by_source(active: DataFrame, current: DataFrame) -> DataFrame:
    """Active leads per contact channel, highest first."""
    counts = active.groupBy("listing_id", "contact_source").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.join(current.select("listing_id"), "listing_id", "left_semi")
    return counts.groupBy("contact_source").agg(F.sum("_n").cast("bigint").alias("leads_cnt")) \
        .orderBy(F.col("leads_cnt").desc(), F.col("contact_source").asc_nulls_last())


def time_to_first_lead(current: DataFrame, active: DataFrame, as_of) -> DataFrame:
    """Days live and hours from creation to the first active lead, per current listing."""
    first = active.groupBy("listing_id").agg(F.min("contact_timestamp").alias("_first"))
    at = ntz(as_of)
    j = current.join(first, "listing_id", "left")
    return j.select(
        "listing_id", "property_type", "region",
        day_boundaries(F.col("source_created_at"), at).alias("days_live"),
        hour_boundaries(F.col("source_created_at"), F.col("_first")).alias("diff_hours_listed_to_lead"),
    )


def time_to_first_lead_quantiles(ttfl: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours to first lead per group.

    ``percentile_approx`` keeps a mergeable summary per group on each map
    task; with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    rows = ttfl.where(F.col("diff_hours_listed_to_lead").isNotNull())
    agg = rows.groupBy("region", "property_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("diff_hours_listed_to_lead", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "region", "property_type", F.col("listings").cast("bigint"),
        F.col("_q")[0].cast("double").alias("p50_hours"),
        F.col("_q")[1].cast("double").alias("p90_hours"),
    )


def daily_lead_trend(active: DataFrame) -> DataFrame:
    """Leads per day per listing, newest day first."""
    return active.groupBy(F.to_date("contact_timestamp").alias("lead_date"), "listing_id").agg(
        F.count(F.lit(1)).alias("leads")
    ).orderBy(F.col("lead_date").desc(), "listing_id")


def price_drop_impact(drops: DataFrame, fact: DataFrame, days: int = 3) -> DataFrame:
    """Leads in the ``days`` before and after each price drop.

    A band join turned into an equi-join: each drop is expanded to the
    calendar days its window touches, and leads are matched on (listing, day).
    The hot listing's leads are thus spread over many (listing, day) keys
    instead of one, and each drop meets only the leads of its window. Leads
    are first counted per (listing, contact time), so copies collapse.
    """
    leads = fact.where(F.col("contact_timestamp").isNotNull()).groupBy(
        "listing_id", "contact_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    leads = leads.withColumn("_day", F.to_date("contact_timestamp"))
    lo = F.col("change_ts") - F.expr(f"INTERVAL {days} DAYS")
    hi = F.col("change_ts") + F.expr(f"INTERVAL {days} DAYS")
    windows = drops.select(
        "listing_id", "change_ts",
        F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias("_day"),
    )
    j = windows.join(leads, ["listing_id", "_day"])
    ts = F.col("contact_timestamp")
    counted = j.groupBy("listing_id", "change_ts").agg(
        F.sum(F.when((ts >= lo) & (ts < F.col("change_ts")), F.col("_n")).otherwise(0)).alias("b"),
        F.sum(F.when((ts >= F.col("change_ts")) & (ts < hi), F.col("_n")).otherwise(0)).alias("a"),
    )
    out = drops.join(counted, ["listing_id", "change_ts"], "left")
    return out.select(
        "listing_id", "change_ts",
        F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("leads_before_3d"),
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("leads_after_3d"),
    )


def demand_supply_index(current: DataFrame, active: DataFrame) -> DataFrame:
    """Per region and type: supply, demand, their shares and the demand/supply index.

    Demand joins supply by plain equality, so a NULL region or type shows 0
    leads while its leads still count in the demand total.
    """
    supply = current.groupBy("region", "property_type").agg(
        F.count(F.lit(1)).alias("active_listings"))
    counts = _leads_per_listing(active).join(
        current.select("listing_id", "region", "property_type"), "listing_id")
    demand = counts.groupBy("region", "property_type").agg(F.sum("leads_cnt").alias("leads"))
    # Totals are scalar subqueries; demand's total includes groups whose
    # NULL region or type matches no supply group.
    total_leads = demand.agg(F.sum("leads")).scalar()
    total_supply = supply.agg(F.sum("active_listings")).scalar()
    j = supply.join(demand, ["region", "property_type"], "left").withColumn(
        "leads", F.coalesce(F.col("leads"), F.lit(0)).cast("bigint"))
    ds = safe_ratio(F.col("leads"), total_leads)
    ss = safe_ratio(F.col("active_listings"), total_supply)
    j = j.withColumn("_ds", ds).withColumn("_ss", ss)
    return j.select(
        "region", "property_type", F.col("active_listings").cast("bigint"), "leads",
        round_half_away(F.col("_ds"), 4).alias("demand_share"),
        round_half_away(F.col("_ss"), 4).alias("supply_share"),
        round_half_away(F.try_divide(F.col("_ds"), F.col("_ss")), 4).alias("demand_supply_index"),
    ).orderBy(F.col("demand_supply_index").desc_nulls_last(), "region", "property_type")


def stale_listings(current: DataFrame, active: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Current listings never contacted, or silent for at least ``days`` days."""
    last = active.groupBy("listing_id").agg(F.max("contact_timestamp").alias("last_lead_ts"))
    at = ntz(as_of)
    j = current.join(last, "listing_id", "left").withColumn(
        "days_since_last_lead", day_boundaries(F.col("last_lead_ts"), at))
    return j.where(F.col("last_lead_ts").isNull() | (F.col("days_since_last_lead") >= days)).select(
        "listing_id", "region", "property_type", "price", "last_lead_ts", "days_since_last_lead",
    ).orderBy(F.col("days_since_last_lead").desc_nulls_last(), "listing_id")


def daily_demand_supply(supply: DataFrame, demand_rows: DataFrame) -> DataFrame:
    """Demand/supply index per export day, region and type.

    ``supply`` has (batch_ts, region, property_type, active_listings);
    ``demand_rows`` one row per lead live at contact time with its version's
    region and type. Day totals come from windows over the small per-day
    group tables.
    """
    sup = supply.select(F.to_date("batch_ts").alias("lead_date"), "region", "property_type",
                        "active_listings")
    dem = demand_rows.groupBy(F.to_date("contact_timestamp").alias("lead_date"), "region",
                              "property_type").agg(F.count(F.lit(1)).alias("leads"))
    day_total = dem.groupBy("lead_date").agg(F.sum("leads").alias("_day_leads"))
    j = sup.join(dem, ["lead_date", "region", "property_type"], "left") \
        .withColumn("leads", F.coalesce(F.col("leads"), F.lit(0)).cast("bigint")) \
        .join(day_total, "lead_date", "left")
    tot_s = F.sum("active_listings").over(Window.partitionBy("lead_date"))
    idx = F.try_divide(safe_ratio(F.col("leads"), F.col("_day_leads")),
                       safe_ratio(F.col("active_listings"), tot_s))
    return j.select(
        "lead_date", "region", "property_type", F.col("active_listings").cast("bigint"), "leads",
        round_half_away(idx, 4).alias("demand_supply_index"),
    )


def price_history_by_region(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Median and quartile spread of the prices of live listings, per export, region and type.

    Exports are numbered, and each version is repeated for the exports at which
    it was live: as many rows as the exports have. Versions start and end at
    export times, so every join is by equality with the calendar, which has one row per export.
    """
    order = Window.orderBy("batch_ts")
    exports = calendar.select("batch_ts", F.row_number().over(order).alias("export"),
                              F.count("batch_ts").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("int").alias("newest"))
    first = exports.select(F.col("batch_ts").alias("effective_from"), F.col("export").alias("first"), "newest")
    end = exports.select(F.col("batch_ts").alias("effective_to"), (F.col("export") - 1).alias("last"))
    live = history.select("region", "property_type", F.col("price").cast("double").alias("price"), "effective_from", "effective_to") \
        .join(F.broadcast(first), "effective_from").join(F.broadcast(end), "effective_to", "left") \
        .withColumn("export", F.explode(F.sequence("first", F.coalesce("last", "newest")))) \
        .join(F.broadcast(exports.select("export", "batch_ts")), "export")
    return live.groupBy("batch_ts", "region", "property_type").agg(
        F.count("price").alias("priced_listings"), F.median("price").alias("median_price"),
        (F.percentile("price", 0.75) - F.percentile("price", 0.25)).alias("price_spread"))


def agent_digest(current: DataFrame, active: DataFrame, as_of) -> DataFrame:
    """Per agent: current listings, the leads on them, and those gone silent.

    A lead counts for the agent who has the listing now.
    """
    silent = stale_listings(current, active, as_of).select("listing_id", F.col("listing_id").alias("_silent"))
    rows = current.select("listing_id", "agent_id").join(_leads_per_listing(active), "listing_id", "left") \
        .join(silent, "listing_id", "left")
    return rows.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("active_listings"),
        F.coalesce(F.sum("leads_cnt"), F.lit(0)).cast("bigint").alias("leads"),
        F.sort_array(F.collect_list("_silent")).alias("silent_listings"))


def underperforming_listings(current: DataFrame, active: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Leads of each current listing against those expected for its region, type and time live.

    Expected is the group's median rate of leads a day times the listing's
    live days; time between a delisting and a return does not count.
    """
    live = history.groupBy("listing_id").agg(
        (F.sum(seconds_between("effective_from", F.coalesce("effective_to", ntz(as_of)))).cast("double") / 86_400)
        .alias("live_days"))
    rows = current.select("listing_id", "region", "property_type").join(live, "listing_id") \
        .join(_leads_per_listing(active), "listing_id", "left") \
        .withColumn("leads", F.coalesce("leads_cnt", F.lit(0)).cast("bigint"))
    usual = rows.groupBy(F.col("region").alias("_region"), F.col("property_type").alias("_type")).agg(
        F.median(safe_ratio(F.col("leads"), F.col("live_days"))).alias("_rate"))
    expected = F.col("live_days") * F.col("_rate")
    return rows.join(usual, F.col("region").eqNullSafe(F.col("_region")) & F.col("property_type").eqNullSafe(F.col("_type"))) \
        .select("listing_id", "region", "property_type", "live_days", "leads", expected.alias("expected_leads"),
                safe_ratio(F.col("leads"), expected).alias("performance"))


def time_on_market(history: DataFrame, newest_export) -> DataFrame:
    """Share of listings still on the market at each age, per property type.

    The Kaplan-Meier estimate: a live listing counts as at risk up to its age
    at ``newest_export`` (a Column), and a listing first seen at some age only from that age on.
    Listings are counted per age first, so the running sums see one row per type and day of age.
    """
    age = lambda at: day_boundaries(F.col("_created"), at)
    listings = history.groupBy("listing_id").agg(
        F.min_by("source_created_at", "effective_from").alias("_created"), F.min("effective_from").alias("_from"),
        F.max_by(F.struct("property_type", "effective_to"), "effective_from").alias("_last"),
    ).where(F.col("_created").isNotNull()).select(
        F.col("_last.property_type").alias("property_type"), age(F.col("_from")).alias("entry"),
        age(F.coalesce("_last.effective_to", newest_export)).alias("exit"),
        F.col("_last.effective_to").isNotNull().cast("int").alias("left"))
    # Each listing enters at one age and is gone from the day after its exit.
    steps = listings.select("property_type", F.inline(F.array(
        F.struct(F.col("entry").alias("age_days"), F.lit(1).alias("risk"), F.lit(0).alias("left")),
        F.struct(F.col("exit").alias("age_days"), F.lit(0).alias("risk"), F.col("left").alias("left")),
        F.struct((F.col("exit") + 1).alias("age_days"), F.lit(-1).alias("risk"), F.lit(0).alias("left")))))
    ages = Window.partitionBy("property_type").orderBy("age_days")
    counts = steps.groupBy("property_type", "age_days").agg(F.sum("risk").alias("risk"), F.sum("left").alias("delisted")) \
        .withColumn("at_risk", F.sum("risk").over(ages)).where(F.col("delisted") > 0)
    return counts.select("property_type", "age_days", "at_risk", "delisted",
                         F.product(1 - F.col("delisted") / F.col("at_risk")).over(ages).alias("share_remaining"))
