"""Reference SQL implementations of the jobs.

Most jobs have a DuckDB query, ``sql/JOB.sql`` next to their module, that computes the same rows as
simply as possible, without optimizing for scale. It documents the job and is used to test it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str | None:
    """Return the reference query for a job's default run, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
