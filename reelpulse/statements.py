"""DuckDB reference queries that specify each job's output, favoring readability over speed.

The statements live in the ``sql`` folder next to each job's code. They expect each table to be
registered as a view of the same name, and may reference one another by file name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
STATEMENT_NAMES = frozenset(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build the named statement, including its dependencies as common table expressions."""
    ctes = [
        f"{dep} AS (\n{_read_sql(dep)})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql(name))
    return [
        dep
        for source in sources
        if source in _SQL_FILES
        for dep in _resolve_dependencies(source)
    ] + [name]
