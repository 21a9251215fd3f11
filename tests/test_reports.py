"""Export completeness, lead latency and price history on hand-made rows."""

import datetime as dt

from propflow.operators import analytics as A
from propflow.operators import history as H
from rows import lead, listing, staged

NAME = "property_listings_2026_03_0{}_060000-p{}.csv"


def test_price_history(spark):
    rows = staged(spark, [listing(f"L{i}", 0, price=p) for i, p in enumerate([10, 20, 40, None])] + [listing("L0", 1, price=11)])
    got = [tuple(r)[3:] for r in A.price_history_by_region(H.build_history(rows), H.export_calendar(rows)).orderBy("batch_ts").collect()]
    assert got == [(3, 20.0, 15.0), (1, 11.0, 0.0)]
