"""Plain SQL statements of what the queries return, for checking the Spark plans.

Each ``sql/<name>.sql`` states one query's result directly over the tables
registered under their own names (join first, ``OR`` joins left as written), in a
dialect DuckDB runs. The tests compare every query having such a file with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def plain_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_plain_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
