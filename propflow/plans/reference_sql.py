"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each query's SQL lives in ``sql/<query>.sql`` and reads the landed tables as views
named ``listing_snapshots``, ``lead_contacts`` and ``landed_files``, and the
named steps of ``sql/shared/listings_and_leads.sql``, which is put before it.
The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def _with_shared_steps(shared: str, query: str) -> str:
    own_steps = query.startswith("WITH ")
    return f"{shared.rstrip()},\n{query[5:]}" if own_steps else shared + query


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL text."""
    shared = (_HERE / "shared" / "listings_and_leads.sql").read_text()
    return {p.stem: _with_shared_steps(shared, p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
