"""DuckDB reference queries over the input tables that define each job's output with its default options.

The queries are written for clarity, not speed. The tests compare job output against them.
"""

import re
from importlib import resources


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    return expand_subqueries(
        (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    files = resources.files(__package__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }
