"""Reference SQL of the queries, for DuckDB over the tables registered as views.

Each ``<query>.sql`` file states what the query of that name returns, written
independently of the Spark code, and the tests compare the two.  Rates are rounded
half away from zero with integer arithmetic, as the Spark code does.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every query that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
