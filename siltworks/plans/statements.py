"""Load a job's DuckDB query from the `<job name>.sql` file next to its module.

A query can depend on CTEs in `shared_sql` by listing them in a `-- uses: a, b` line.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"


def build_job_sql(job: Callable) -> str | None:
    """Return a self-contained query over views named after the archive's tables, or None if the job has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_cte_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_cte_dependencies(sql: str) -> dict[str, str]:
    """Recursively load the shared CTEs that a query uses, in dependency order."""
    ctes = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            cte_sql = (SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _resolve_cte_dependencies(cte_sql) | {name: cte_sql}
    return ctes
