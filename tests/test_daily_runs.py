"""What single daily runs do to the stored fact and mart, and listings that were lost by mistake."""

import datetime as dt
import random

from propflow.operators import  leads as L
from rows import DAY, facts, lead


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_outlook_equals_a_chain_ladder_by_hand(spark):
    rng = random.Random(8)
    made = [(f"C{rng.randrange(90)}", DAY[rng.randrange(8)], rng.choice([-1, 0, 0, 0, 1, 1, 2, 4])) for _ in range(160)]
    made = [(c, t, t + dt.timedelta(days=late, hours=1)) for c, t, late in made if DAY[1] <= t + dt.timedelta(days=late) <= DAY[9]]
    first = {}
    for c, t, at in made:
        first[c] = min((at, t), first.get(c, (at, t)))
    start, end = min(at for _, _, at in made).date(), max(at for _, _, at in made).date() - dt.timedelta(days=1)
    rest = [(t.date(), max(0, (at.date() - t.date()).days)) for at, t in first.values() if at.date() <= end and start <= t.date() <= end]
    age = lambda day: (end - day).days
    want = {}
    for day in {d for d, _ in rest}:
        so_far = expected = sum(d == day for d, _ in rest)
        for k in range(age(day) + 1, max(age(d) for d, _ in rest) + 1):
            upto, before = (sum(late <= n for d, late in rest if age(d) >= k) for n in (k, k - 1))
            expected *= upto / before if before else 1
        want[day] = (so_far, round(expected, 9))
    got = L.daily_leads_outlook(facts(spark, [lead(c, "L1", t, ingested=at) for c, t, at in made])).collect()
    assert {r.lead_date: (r.leads_so_far, round(r.expected_leads, 9)) for r in got} == want
    assert len(want) > 5 and any(e > n for n, e in want.values())
