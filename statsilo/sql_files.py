"""Reference SQL kept beside the code of each job, as ``<job>.sql`` files.

Each file states a job's result in DuckDB SQL over the input tables named as
views; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_path(name: str) -> Path | None:
    for path in _ROOT.rglob(f"{name}.sql"):
        return path
    return None


def load_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when the job has none."""
    path = sql_path(name)
    return path.read_text(encoding="utf-8") if path else None
