"""The retail and market jobs.

Every job comes in two layers: a transform from input DataFrames to the
result (usable on batch or, where noted, streaming frames), and a job function
``name(spark, root)`` that reads the stored feeds under ``root`` and returns
the result DataFrame.  ``.sql`` files beside the modules state some results in
plain SQL over the same tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Text of the SQL statement ``<name>.sql`` kept beside the job modules."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
