"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is stored next to its job's code, in a file named after the job, and uses the shared CTEs
in ``plans/terms.sql``. The queries are written to be easy to verify rather than fast, and the
tests compare each job's output with its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_CTES_PATH = Path(__file__).parent / "plans" / "terms.sql"


def has_sql(job: Callable) -> bool:
    return _get_sql_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Load the job's reference query, which expects each input table as a view of the same name."""
    return with_common_ctes(_get_sql_path(job).read_text())


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` so that the shared CTEs are in scope."""
    return f"{_COMMON_CTES_PATH.read_text()}\nSELECT * FROM (\n{query})"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
