"""Reference SQL for cross-checking query results with DuckDB.

Each package stores its statements in ``sql/NAME.sql``. Statements reference the input tables
by name, and an ``{{other}}`` placeholder inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_crosscheck(name: str) -> bool:
    """Return whether reference SQL exists for ``name``."""
    return name in _SQL_FILES


def load_crosscheck_sql(name: str) -> str:
    """Load the reference SQL for ``name``, recursively expanding placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_crosscheck_sql(match[1])})", template
    )
