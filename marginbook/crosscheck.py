"""Independent DuckDB reference queries for validating job output.

A job whose result can be expressed exactly in SQL has ``sql/<job>.sql`` next to its code, which
reads views named after the source tables. The tests compare each job with its reference query.

A ``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs with those names, and
``a as c`` aliases the first as ``c``. Files in a ``parts`` directory are only used as dependencies
and don't correspond to a job.
"""

import re
from functools import cache
from pathlib import Path


def load_queries() -> dict[str, str]:
    """Return the complete reference query for each job that has one."""
    return {
        name: load_query(name)
        for name, file in _files().items()
        if file.parent.name != "parts"
    }


def load_query(name: str) -> str:
    """Load the named query with its dependencies included as CTEs."""
    return with_dependency_ctes(_text(name))


def with_dependency_ctes(sql: str) -> str:
    """Wrap ``sql`` in a single statement that defines its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{alias} AS (\n{cte_sql})" for alias, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Add dependencies to ``ctes`` in topological order, skipping names already defined."""
    for line in re.findall(r"^ *-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                _collect_dependencies(_text(source), ctes)
                ctes[alias or source] = _text(source)


def _text(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in sorted(Path(__file__).parent.rglob("*.sql"))}
