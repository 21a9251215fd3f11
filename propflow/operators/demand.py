"""Why demand moves: effect of price drops against similar listings, lost contacts and what to offer them,
and the movement of the reported leads from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions import order_key, pick_one
from propflow.operators import history as H, leads as L
from propflow.operators.analytics import price_drop_impact

GROUP = ["region", "property_type"]


# -- price drops ---------------------------------------------------------------------

def price_drop_effect(history: DataFrame, fact: DataFrame, days: int = 3) -> DataFrame:
    """Leads before and after price drops, against listings of the same region and type that kept their price.

    Controls of a drop are live, with one price, region and type, from ``days``
    before it to ``days`` after it. Drops without a control, or whose own
    listing was not live all that time, are left out.

    Drops are never joined with their controls. What a group's controls did
    around an export is the same for all drops of that export, so it is summed
    once for each group and export, and a running sum counts the controls.
    """
    reach = F.expr(f"INTERVAL {days} DAYS")
    at, lead_at = F.col("change_ts"), F.col("contact_timestamp")
    covered = (F.col("live_from") <= at - reach) & (F.col("live_to").isNull() | (at + reach <= F.col("live_to")))
    opened = history.select("listing_id", F.col("effective_from").alias("change_ts"), *GROUP)
    drops = price_drop_impact(H.price_drops(history), fact, days).join(opened, ["listing_id", "change_ts"]) \
        .join(H.merge_versions(history), "listing_id").where(covered)
    steady = H.merge_versions(history, ["price", *GROUP]).where(
        F.col("live_to").isNull() | (F.col("live_from") + reach <= F.col("live_to") - reach))

    # Drops happen at export times, so there are no more of these than exports.
    times = H.price_drops(history).select("change_ts").distinct().withColumn("day", F.to_date("change_ts"))
    leads = fact.where(lead_at.isNotNull()).groupBy("listing_id", "contact_timestamp").agg(F.count(F.lit(1)).alias("n"))
    near = leads.join(steady, "listing_id").where((F.col("live_from") <= lead_at) & (F.col("live_to").isNull() | (lead_at < F.col("live_to")))) \
        .withColumn("day", F.explode(F.sequence(F.to_date(lead_at - reach), F.to_date(lead_at + reach)))) \
        .join(F.broadcast(times), "day").where(covered & (at - reach <= lead_at) & (lead_at < at + reach))

    counts = ["controls", "drops", "before", "after", "control_before", "control_after"]

    def rows(df: DataFrame, time, turn: int, **given) -> DataFrame:
        return df.select(*GROUP, time.alias("time"), F.lit(turn).alias("turn"),
                         *[given.get(c, F.lit(0)).cast("bigint").alias(c) for c in counts])

    # At one time, spans that begin to serve as controls come first and those that cease to come last.
    steps = rows(steady, F.col("live_from") + reach, 0, controls=F.lit(1)) \
        .unionByName(rows(drops, at, 1, drops=F.lit(1), before=F.col("leads_before_3d"), after=F.col("leads_after_3d"))) \
        .unionByName(rows(near, at, 1, control_before=F.when(lead_at < at, F.col("n")).otherwise(0),
                          control_after=F.when(lead_at >= at, F.col("n")).otherwise(0))) \
        .unionByName(rows(steady.where("live_to is not null"), F.col("live_to") - reach, 2, controls=F.lit(-1)))
    steps = steps.groupBy(*GROUP, "time", "turn").agg(*[F.sum(c).alias(c) for c in counts])
    steps = steps.withColumn("controls", F.sum("controls").over(Window.partitionBy(*GROUP).orderBy("time", "turn")))
    mean = lambda total: F.sum(total) / F.sum("drops")
    out = steps.where("drops > 0 and controls > 0").groupBy(*GROUP).agg(
        F.sum("drops").alias("drops"), mean("before").alias("leads_before"), mean("after").alias("leads_after"),
        *[mean(F.col("drops") * F.col(c) / F.col("controls")).alias(c) for c in ("control_before", "control_after")])
    return out.withColumn("lift", F.try_divide(F.try_divide("leads_after", "leads_before"), F.try_divide("control_after", "control_before")))


# -- lost contacts ---------------------------------------------------------------------

def nearest_by_price(wanted: DataFrame, offers: DataFrame, alike: list[str], most: int = 3) -> DataFrame:
    """(*alike, price, alternatives): for each wanted price, the ``most`` offers that are nearest to it, nearest first.

    Offers (listing_id, price) must agree in the columns ``alike``, where NULL matches
    nothing; ties go to the lesser id. Prices on offer are numbered within their
    group, and a wanted price meets only the nearest numbers on either side.
    """
    least = F.row_number().over(Window.partitionBy(*alike, "price").orderBy("listing_id"))
    priced = offers.where("price is not null").withColumn("_n", least).where(F.col("_n") <= most) \
        .groupBy(*alike, "price").agg(F.collect_list("listing_id").alias("ids"))
    asked = wanted.dropna(subset=[*alike, "price"]).select(*alike, "price").distinct()
    prices = priced.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True) \
        .groupBy(*alike, "price").agg(F.first("ids", ignorenulls=True).alias("ids"), F.max("asked").alias("asked")) \
        .withColumn("place", F.count("ids").over(Window.partitionBy(*alike).orderBy("price")))
    near = prices.where("asked").select(*alike, "price", F.explode(F.sequence(F.col("place") - most + 1, F.col("place") + most)).alias("place"))
    found = near.join(prices.where("ids is not null").select(*alike, "place", "ids", F.col("price").alias("offered")), [*alike, "place"])
    found = found.select(*alike, "price", F.abs(F.col("offered") - F.col("price")).alias("off"), F.explode("ids").alias("id"))
    return found.groupBy(*alike, "price").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("off", "id"))), 1, most)["id"].alias("alternatives"))


def recover_lost_leads(cleaned: DataFrame, history: DataFrame) -> DataFrame:
    """Contacts all of whose listings are gone, with up to three live listings like the one they asked for last.

    Alike are listings of the same region, city and type; see ``nearest_by_price``.
    """
    alike = ["region", "city", "property_type"]
    current = H.current_listings(history)
    last = history.groupBy("listing_id").agg(F.max_by(F.struct(*alike, "price"), "effective_from").alias("last")).select("listing_id", "last.*")
    lost = L.orphan_leads(cleaned.where("contact_id is not null"), current).join(last, "listing_id") \
        .join(L.valid_leads(cleaned, current).select("contact_id"), "contact_id", "left_anti")
    newest = order_key(*[(c, "desc", True) for c in ("snapshot_ts", "ingested_at", "contact_timestamp", "listing_id")], largest=True)
    lost = pick_one(lost, ["contact_id"], newest, ["contact_id", "listing_id", "contact_timestamp", *alike, "price"], largest=True)
    return lost.join(nearest_by_price(lost, current, alike), [*alike, "price"], "left").select(
        "contact_id", "listing_id", "contact_timestamp", F.coalesce("alternatives", F.array().cast("array<string>")).alias("alternatives"))


# -- movement of the reported leads ------------------------------------------------------

def kpi_movement(cleaned: DataFrame, history: DataFrame, calendar: DataFrame, spans: DataFrame = None) -> DataFrame:
    """Why the leads reported for a region and type changed with each daily run.

    A contact counts where the preferred of its leads that are valid in a run
    belongs. That changes only when a lead lands or a listing appears, goes or
    changes its group, so contacts are looked at in those runs alone, not in all.
    Leads are brought together by contact once, and all its runs are judged there.

    ``spans`` are the ``merge_versions`` of ``history`` by group, for callers that have
    stored them: Spark can then split the leads of a listing with very many among tasks.
    """
    spans = H.merge_versions(history, GROUP) if spans is None else spans
    # Rows loaded together share their load time; only distinct times are compared with the calendar.
    loads = cleaned.select("ingested_at").distinct().join(
        F.broadcast(calendar), (F.col("ingested_at") <= F.col("batch_ts")) & (F.col("prev_batch_ts").isNull() | (F.col("ingested_at") > F.col("prev_batch_ts")))) \
        .select("ingested_at", F.col("batch_ts").alias("first_run"))
    # Copies of a lead in other files are for the same listing, so the preference needs no file name.
    valid = cleaned.where("contact_id is not null").join(loads, "ingested_at").join(spans, "listing_id").select(
        "contact_id", L.delivery_order().dropFields("file_name").alias("rank"), F.struct(*GROUP).alias("group"),
        F.greatest("first_run", "live_from").alias("start"), F.col("live_to").alias("end")).where("end is null or start < end")
    rows = Window.partitionBy("contact_id").orderBy("start")
    every = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    contacts = valid.select("*", F.collect_list(F.struct("rank", "group", "start", "end")).over(every).alias("leads"), F.row_number().over(rows).alias("n")) \
        .where("n = 1").select("leads", F.array_sort(F.array_distinct(F.array_compact(F.concat("leads.start", "leads.end")))).alias("runs"))
    there = lambda run: F.filter("leads", lambda x: (x["start"] <= run) & (x["end"].isNull() | (run < x["end"])))
    placed = contacts.select("runs", F.transform("runs", lambda run: F.array_max(there(run))["group"]).alias("groups"))
    moves = placed.select(F.inline(F.transform("runs", lambda run, i: F.struct(
        run.alias("run"), (i == 0).alias("first"), F.get("groups", i).alias("now"), F.get("groups", i - 1).alias("before"))))) \
        .where(~F.col("now").eqNullSafe(F.col("before")))
    came = F.when(F.col("first"), "new_contacts").when(F.col("before").isNull(), "relisted").otherwise("moved_in")
    went = F.when(F.col("now").isNull(), "delisted").otherwise("moved_out")
    moves = moves.select("run", F.inline(F.array(F.struct(F.col("now").alias("group"), came.alias("kind")),
                                                 F.struct(F.col("before").alias("group"), went.alias("kind"))))).where("group is not null")
    gains, losses = ["new_contacts", "relisted", "moved_in"], ["delisted", "moved_out"]
    moves = moves.groupBy("run", "group.region", "group.property_type").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in gains + losses])

    # From here on there is at most one row for each run and group.
    runs = Window.partitionBy(*GROUP).orderBy("run")
    net = F.expr(" + ".join(gains) + " - " + " - ".join(losses))
    spans = moves.withColumn("after", F.sum(net).over(runs)).withColumn("next_run", F.lead("run").over(runs)).withColumn("net", net)
    every = spans.join(F.broadcast(calendar.select("batch_ts")), (F.col("batch_ts") >= F.col("run")) & (F.col("next_run").isNull() | (F.col("batch_ts") < F.col("next_run"))))
    moved = lambda c: F.when(F.col("batch_ts") == F.col("run"), F.col(c)).otherwise(0)
    return every.select(
        F.col("batch_ts").alias("run_ts"), *GROUP, (F.col("after") - moved("net")).alias("leads_before"),
        *[moved(c).alias(c) for c in ("new_contacts", "relisted", "moved_in", "delisted", "moved_out")],
        F.col("after").alias("leads_after")).where("leads_before > 0 or leads_after > 0")
