"""Reference SQL for the queries, one file per query, written for DuckDB over the raw tables.

Each file states what its query returns in plain SQL, without Spark, so
tests can compare a job's result with an independent evaluation over the
same tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (HERE / f"{name}.sql").read_text()
