"""Load the ``.sql`` files next to the jobs: DuckDB reference queries for validating results on small datasets.

A statement references raw tables by name. A directive such as ``-- uses: a, b`` makes other statements and
their transitive dependencies available as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies included."""
    return with_dependencies(_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Return ``sql`` as a self-contained query, with one common table expression (CTE) per dependency."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(query)).replace(",", " ").split():
            if name not in dependencies:
                body = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
