"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``sql/<name>.sql`` file is a query over the input tables registered as
views under their table names; it is named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
