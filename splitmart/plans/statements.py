"""Loader for the DuckDB queries stored alongside the jobs.

The queries reference source tables by name and assume the default settings. A ``{{name}}``
placeholder expands to the query in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Return the SQL of the query ``name`` with all placeholders expanded."""
    return expand_query_references(_files()[name].read_text(encoding="utf-8"))


def expand_query_references(sql: str) -> str:
    """Recursively inline each ``{{name}}`` placeholder as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
