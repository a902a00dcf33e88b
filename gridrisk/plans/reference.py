"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/{job}.sql`` is written the naive way (correlated subqueries, cross joins,
one global window) over views named after the input tables, so that it checks the
scalable plan independently. It runs on DuckDB in the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str | None:
    f = resources.files("gridrisk.plans").joinpath("sql", f"{job}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_jobs() -> list[str]:
    d = resources.files("gridrisk.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
