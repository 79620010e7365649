"""Reference SQL queries that define the expected output of the jobs.

A job's query is in ``sql/<job>.sql`` next to its module. It targets DuckDB, reads the input tables
as views, assumes the default policy, and favours clarity over performance. The tests compare each
job's output with its query; the jobs themselves never run these queries.
"""

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query with the shared CTEs, or ``None`` if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs (accounts, candidates, outbox, ...) to a query."""
    ctes_file = resources.files("idlewatch.plans") / "sql" / "shared_definitions.sql"
    return f"{ctes_file.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
