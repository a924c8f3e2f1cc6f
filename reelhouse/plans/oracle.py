"""DuckDB reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file states, over the source tables registered as views
under their own names, what the job of the same name returns.  The lookups
held as raw extract lines are parsed by ``sql/extract_lookups.sql``, which is
put in front of every statement as common table expressions.  Tests run both
sides and compare.
"""

from __future__ import annotations

from importlib import resources

SQL_DIR = resources.files("reelhouse.plans") / "sql"


def lookups_sql() -> str:
    return (SQL_DIR / "extract_lookups.sql").read_text()


def query_sql(name: str) -> str:
    """The statement for one job, with the lookup expressions in front."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {lookups_sql().strip()}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in SQL_DIR.iterdir()
        if p.name.endswith(".sql") and p.name != "extract_lookups.sql"
    )


def all_sql() -> dict[str, str]:
    return {n: query_sql(n) for n in names()}
