"""Loader for the DuckDB reference queries that define each job's expected output.

Queries read the input tables as views of the same name and use ``{{name}}`` placeholders to
reference the result of another query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _sql_files()


def equivalent_sql(name: str) -> str:
    """Return the named query with its placeholders recursively expanded into subqueries."""
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
