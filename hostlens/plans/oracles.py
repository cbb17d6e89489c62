"""Independent DuckDB statements of what each query returns.

Each ``sql/<query>.sql`` file is a single SELECT over the raw tables
(registered as views under their names) and, where it says so in a
``-- uses:`` header, over other queries' results.  :func:`oracle_sql` inlines
those as common table expressions, so every statement runs on its own.  The
tests compare the Spark result of each query with its statement.
"""

from __future__ import annotations

import functools
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@functools.cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def given(name: str) -> set[str]:
    """Derived tables that the statement for ``name`` reads as they are, because
    they have no statement of their own; whoever runs it supplies them."""
    known = available()
    return {t for dep in _uses(name) for t in (given(dep) if dep in known else {dep})}


def oracle_sql(name: str) -> str:
    """The statement for ``name``, self-contained but for the tables ``given``."""
    order: list[str] = []
    known = available()

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order and dep in known:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _statement(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_statement(d)}\n)" for d in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _statement(name: str) -> str:
    """The statement without its leading comment lines or trailing semicolon."""
    lines = _text(name).strip().splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";")
