"""Reference SQL queries that define the jobs' expected results.

Each job with an exact result has a ``.sql`` file of the same name next to it, in DuckDB's dialect.
The queries favor clarity over scalability, and the tests compare each job's output against them.
``{{other}}`` in a file includes the query from ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
