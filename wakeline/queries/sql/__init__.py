"""DuckDB reference SQL for many of the queries, written against views named after the input tables.

Each statement defines a job's expected output without streaming, storage or skew handling, and the tests compare
the job against it. DuckDB parses JSON more leniently than the jobs do, so duplicate field names are not covered.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
# Shared CTE files in dependency order: each may only reference those before it.
_SHARED_DEFINITIONS = ("changes", "snapshot", "routes", "audit", "logs")


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL and prepend the shared CTEs it depends on."""
    query = (_SQL_DIR / f"{name}.sql").read_text().strip()
    ctes = []
    for cte_file in reversed(_SHARED_DEFINITIONS):
        cte_sql = (_SQL_DIR / "shared" / f"{cte_file}.sql").read_text().strip()
        referenced_names = set(re.findall(r"\w+", " ".join([query, *ctes])))
        if referenced_names.intersection(
            re.findall(r"^(\w+) AS \(", cte_sql, re.MULTILINE)
        ):
            ctes.insert(0, cte_sql)
    return f"WITH\n{',\n'.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query
