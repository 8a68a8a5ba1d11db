"""Reference SQL statements for validating query results against DuckDB.

Each statement is stored as ``sql/<name>.sql`` in the package of the query it validates. It reads
the input tables by name and can include another statement as a subquery with ``{{name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Check if a query has reference SQL. Random, ML, approximate and iterative queries don't."""
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return a statement's SQL with referenced statements recursively inlined as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
