"""Reference SQL that defines the expected result of each query.

A query's reference SQL is in ``sql/<function name>.sql`` next to its module, written for DuckDB over an extract's
tables. It favours clarity over scalability, and the tests compare each query against its reference.
A ``-- uses: a, b`` directive includes the shared subqueries ``a`` and ``b`` from ``tallyhouse/sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_query_sql(query: Callable[..., object]) -> str | None:
    """Return the query's reference SQL as one statement, or None if it has no fixed expected result."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_subqueries(sql: str) -> str:
    """Prepend a CTE for each shared subquery that the statement uses, directly or transitively."""
    ctes = ",\n".join(
        f"{name} AS (\n{subquery_sql})"
        for name, subquery_sql in _find_shared_subqueries(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _find_shared_subqueries(sql: str) -> dict[str, str]:
    subqueries: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            subquery_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            subqueries |= _find_shared_subqueries(subquery_sql) | {name: subquery_sql}
    return subqueries
