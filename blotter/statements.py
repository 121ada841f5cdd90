"""Load the DuckDB reference queries that define each job's expected output.

Each job's module has a ``NAME.sql`` file next to it, written for readability rather than speed. The tests compare
each job with its reference query. An ``{{other}}`` placeholder expands to ``other.sql`` as a subquery.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _find_statement_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_statement_files())


def load_statement(name: str) -> str:
    """Load the statement ``name``, expanding its placeholders into a single query over the input tables."""
    sql = _find_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
