"""Loader for the reference DuckDB statements in each package's `sql` directory.

Each statement defines the expected result of the query with the same name, favoring simplicity over
scalability. Tests compare the Spark jobs against them. `${name}` includes another statement.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def statement_names() -> set[str]:
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Return the SQL statement `name` with its includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: statement(match[1]), sql)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
