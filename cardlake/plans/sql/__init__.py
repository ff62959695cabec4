"""Reference SQL (DuckDB dialect) stating what several jobs return.

``warehouse.sql`` derives the four warehouse tables from views named after
the raw tables; every other file is one job's result over those tables.
Tests run them in DuckDB over the same Parquet files and compare with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse.sql")


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for job ``name`` over the raw views."""
    ctes = "\n".join(line for line in _read("warehouse").splitlines() if not line.startswith("--"))
    return f"WITH {ctes}\n{_read(name)}"
