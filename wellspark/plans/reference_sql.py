"""Reference SQL of the outputs, written independently for DuckDB.

Each `sql/NAME.sql` selects one output from the CTEs of `fact_table.sql`
(canonical, kept, deduped, fact), over the raw tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
Spark plans with the result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FACT_CTES = (_HERE / "fact_table.sql").read_text()


def available() -> list[str]:
    """Names of the outputs that have reference SQL."""
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))


def reference_sql(name: str) -> str:
    """Complete DuckDB query of one output."""
    body = (_HERE / "sql" / f"{name}.sql").read_text()
    return f"{_FACT_CTES}\n{body}"
