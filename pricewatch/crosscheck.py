"""DuckDB reference queries for validating job output.

Each job's query is in a ``.sql`` file named after the job, next to its code. Queries favour clarity
over scalability and use a different approach from the job where possible. A ``{{name}}``
placeholder expands to the query or regex pattern with that name.
"""

import re
from functools import cache
from pathlib import Path

_SPACES = r"\s\v\x85\p{Z}"
_PATTERNS = {
    "space": f"[{_SPACES}]",
    "non_space": f"[^{_SPACES}]",
    "outer_space": f"^[{_SPACES}]+|[{_SPACES}]+$",
    "day_first": r"\d{1,2}/\d{1,2}/\d{4}",
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a SQL statement and expand it into a standalone query over the input tables."""
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder in a query with its regex pattern or subquery."""

    def resolve_placeholder(match: re.Match) -> str:
        name = match[1]
        return _PATTERNS.get(name) or f"(\n{load_statement(name)})"

    return re.sub(r"\{\{(\w+)\}\}", resolve_placeholder, sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
