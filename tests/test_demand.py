"""Price drops against controls, offers to lost contacts and movement of the reported leads, against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from propflow.operators import demand as D, history as H, leads as L
from rows import DAY, facts, lead, listing, staged

DAYS = 14


@pytest.fixture(scope="module")
def market():
    """Made-up exports (listing rows by day) and leads, with gaps, moves, missing values and repeats."""
    rng = random.Random(5)
    exports = {}
    for n in range(30):
        price, region = rng.choice([None, 90, 100]), rng.choice(["NORTH", None])
        for day in range(DAYS):
            if rng.random() < .1 and price:
                price -= rng.choice([5, -5])
            if rng.random() < .02:
                region = "SOUTH"
            if rng.random() < (.99 if n < 22 else .6) and not (n > 25 and day > 9):
                exports[day, f"L{n:02}"] = listing(f"L{n:02}", day, price=price, region=region)
    leads = []
    for k in range(400):
        at = DAY[0] + dt.timedelta(hours=rng.randrange(-30, 24 * DAYS))
        leads.append(lead(rng.choice([None, *[f"C{c}" for c in range(150)]]), f"L{rng.randrange(32):02}", at,
                          ingested=at + dt.timedelta(hours=rng.choice([0, 1, 50])), file_name=f"f{k}"))
    return exports, leads + leads[:9]


@pytest.fixture(scope="module")
def tables(spark, market):
    exports = staged(spark, list(market[0].values()))
    return H.build_history(exports), facts(spark, market[1]), H.export_calendar(exports)


def preference(row):
    return row[4], row[6], row[3], row[2], row[1], row[5]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_kpi_movement_equals_a_replay(market, tables):
    exports, leads = market
    fact, before, want = {}, {}, []
    for day in range(DAYS):
        groups = {lid: (x[3], x[1]) for (d, lid), x in exports.items() if d == day}
        known, valid = set(fact), {}
        for x in leads:
            if x[0] and x[1] in groups and x[6] <= DAY[day]:
                valid[x[0]] = max(valid.get(x[0], x), x, key=preference)
        fact |= {c: x[1] for c, x in valid.items()}
        after = {c: groups[lid] for c, lid in fact.items() if lid in groups}
        for g in {*before.values(), *after.values()}:
            came = Counter("new" if c not in known else "back" if c not in before else "in" for c in after if after[c] == g != before.get(c))
            went = Counter("gone" if c not in after else "out" for c in before if before[c] == g != after.get(c))
            want.append((DAY[day], *g, list(before.values()).count(g), came["new"], came["back"], came["in"], went["gone"], went["out"],
                         list(after.values()).count(g)))
        before = after
    history, cleaned, calendar = tables
    assert rows(D.kpi_movement(cleaned, history, calendar)) == sorted(want, key=str)
    assert all(any(x[n] for x in want) for n in range(3, 10))


def test_price_drop_effect_equals_joining_drops_with_controls(market, tables):
    history, cleaned, _ = tables
    exports, leads = market
    fact = [x for x in leads if x[0]]
    reach = dt.timedelta(days=3)
    versions = history.orderBy("listing_id", "effective_from").collect()

    def live(lid, at, columns):
        """Values of the versions that cover the six days around ``at``, or None if there is a gap."""
        mine = [v for v in versions if v.listing_id == lid and v.effective_from < at + reach and (v.effective_to is None or v.effective_to > at - reach)]
        whole = mine and mine[0].effective_from <= at - reach and (mine[-1].effective_to is None or mine[-1].effective_to >= at + reach) \
            and all(a.effective_to == b.effective_from for a, b in zip(mine, mine[1:]))
        return {tuple(v[c] for c in columns) for v in mine} if whole else None

    def near(lid, at):
        times = [x[3] for x in fact if x[1] == lid]
        return sum(at - reach <= t < at for t in times), sum(at <= t < at + reach for t in times)

    found = {}
    for a, b in zip(versions, versions[1:]):
        if a.listing_id == b.listing_id and a.price is not None and b.price is not None and b.price < a.price:
            at, group = b.effective_from, (b.region, b.property_type)
            controls = [near(lid, at) for lid in {v.listing_id for v in versions}
                        if len(same := live(lid, at, ["region", "property_type", "price"]) or ()) == 1 and [*same][0][:2] == group]
            if controls and live(b.listing_id, at, []) is not None:
                found.setdefault(group, []).append((*near(b.listing_id, at), *[sum(c) / len(controls) for c in zip(*controls)]))
    want = []
    for group, drops in found.items():
        before, after, c_before, c_after = means = [sum(x) / len(drops) for x in zip(*drops)]
        want.append((*group, len(drops), *means, after / before / (c_after / c_before) if before and c_before and c_after else None))
    got = rows(D.price_drop_effect(history, facts(history.sparkSession, fact)))
    assert len(want) > 1 and [x[:3] for x in got] == [x[:3] for x in sorted(want, key=str)]
    for x, y in zip(got, sorted(want, key=str)):
        assert list(x[3:]) == pytest.approx(list(y[3:]))


def test_lost_contacts_get_the_nearest_listings(market, tables):
    history, cleaned, _ = tables
    current = {x.listing_id: x for x in H.current_listings(history).collect()}
    last = {x.listing_id: x for x in history.orderBy("effective_from").collect()}
    valid = {x[0] for x in market[1] if x[1] in current}
    newest = {}
    for x in market[1]:
        if x[0] and x[0] not in valid and x[1] in last:
            newest[x[0]] = max(newest.get(x[0], x), x, key=lambda r: (r[4], r[6], r[3], r[1]))
    want = []
    for c, x in newest.items():
        gone = last[x[1]]
        alike = [(abs(o.price - gone.price), lid) for lid, o in current.items() if None not in (gone.region, gone.price, o.price)
                 and (o.region, o.city, o.property_type) == (gone.region, gone.city, gone.property_type)]
        want.append((c, x[1], x[3], [lid for _, lid in sorted(alike)[:3]]))
    assert rows(D.recover_lost_leads(cleaned, history)) == sorted(want, key=str)
    assert {len(x[3]) for x in want} >= {0, 3}


def test_nearest_prices_with_ties(spark):
    rng = random.Random(1)
    offers = [(f"L{n:02}", rng.choice(["a", "b", None]), rng.choice([None, *range(12)])) for n in range(60)]
    wanted = [(k, p) for k in ("a", "b", "c", None) for p in (None, *range(-2, 14))]
    got = D.nearest_by_price(spark.createDataFrame(wanted, "kind string, price int"), spark.createDataFrame(offers, "listing_id string, kind string, price int"), ["kind"])
    want = [(k, p, [lid for _, lid in sorted((abs(q - p), lid) for lid, g, q in offers if g == k and q is not None)[:3]])
            for k, p in wanted if k in ("a", "b") and p is not None]
    assert rows(got) == sorted(want, key=str)
