"""DuckDB SQL equivalents of the queries, written against views named after the tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_statements() -> dict[str, str]:
    """Load the available SQL statements, keyed by query name."""
    names = sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
    return {name: _render_statement(name) for name in names}


def _render_statement(name: str) -> str:
    """Read a SQL file, recursively replacing ``{{other}}`` with ``other.sql`` as a subquery."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{_render_statement(match[1])})",
        template,
    )
