"""Jobs over a folder of tables, and DuckDB reference SQL for the jobs plain SQL can state."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to a DuckDB query over views named like the input tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
