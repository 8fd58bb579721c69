"""Built-in jobs for the shop dataset. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write use a new warehouse under the cluster's checkpoint directory; the data directory is never
modified. Where a result can be expressed in plain SQL, `sql/` contains a DuckDB reference query named
after the job. The tests validate each job's output against its reference query.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def load_expected_sql(name: str) -> str:
    """Load a job's reference query, replacing each `{{part}}` with the shared subquery of that name."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_expected_sql('parts/' + match[1])})",
        template,
    )
