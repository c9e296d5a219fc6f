"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each statement states, in plain SQL over views named ``title_basics``,
``title_akas``, ``title_ratings`` and ``feed_lines``, what a job returns. The
tests run both and compare the rows. Files in ``sql/`` either continue the
shared warehouse definitions in ``warehouse_base.sql`` or, when their first
line is ``-- standalone``, are complete statements on their own.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_FRAGMENTS = {"warehouse_base", "feed_base"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    body = _read(name)
    if body.startswith("-- standalone"):
        return body
    if body.startswith("-- feed"):
        return "WITH " + _read("feed_base") + "\n" + body
    return "WITH " + _read("warehouse_base") + "\n" + body


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _FRAGMENTS)
