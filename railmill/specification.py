"""Reference SQL queries that specify the expected output of the jobs."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_specification_sql(job: Callable) -> str | None:
    """Load the DuckDB reference query for ``job`` with default options, or None if it has none.

    The query is stored in the ``sql`` folder of the job's package and reads the raw tables by name.
    It is written for clarity rather than scale, and the tests compare the job's output against it.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
