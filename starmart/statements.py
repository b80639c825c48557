"""Reference SQL for the queries, run on DuckDB to verify their results independently.

Each statement is stored in the `sql` folder of its query's package and reads a data folder's tables by name.
The placeholder `{{ other }}` expands to the statement `other` in parentheses.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def statement(name: str) -> str:
    """Return the SQL of the named statement, with includes expanded recursively."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{statement(match[1])}\n)", _files()[name].read_text().strip()
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
