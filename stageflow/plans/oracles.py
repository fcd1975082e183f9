"""SQL statements of expected query results, for checking the jobs against an independent engine.

Each `<query>.sql` file beside the job modules is one DuckDB statement over the
tables registered as views under their own names (`visit_records`, `sites`, ...).
It states what the job of the same name returns, written without Spark.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
