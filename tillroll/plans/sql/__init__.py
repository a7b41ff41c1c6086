"""Reference SQL (DuckDB dialect) stating what each query returns.

``models.sql`` defines the warehouse models as common table expressions;
each ``<query>.sql`` is the final statement over them.  Tests run these
through DuckDB on the same Parquet tables and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "models")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one query: the model prelude plus its body."""
    prelude = "\n".join(
        line for line in _read("models.sql").splitlines() if not line.lstrip().startswith("--")
    )
    # A body either is a SELECT or starts with ", extra AS (...)" to add its own CTEs.
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {prelude}\n{body}"
