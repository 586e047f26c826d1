"""Independent reference implementations of the jobs, written as row-level DuckDB SQL.

``NAME.sql`` computes the result called ``NAME`` from the input tables. Within a file, ``{{other}}``
expands to the statement in ``other.sql``. The tests compare each job with its reference statement.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return the named SQL statement with its includes recursively expanded as subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", template
    )
