"""Reference SQL for DuckDB, one file per query in ``sql/``, named for what it computes.

Each file states a query's result independently of the Spark plan, over the landed tables
registered as views under their names. A file may start with ``-- needs: a, b`` to use the
results of other files as views; ``reference_sql`` inlines those as common table
expressions. Files whose first comment line says ``Helper view`` are only used that way.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _raw() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0]
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:") :].split(",") if n.strip()]
    return []


def _ordered(name: str, raw: dict[str, str], seen: list[str]) -> list[str]:
    for dep in _needs(raw[name]):
        if dep not in seen:
            _ordered(dep, raw, seen)
            seen.append(dep)
    return seen


def compose(name: str) -> str:
    """The complete SQL of ``name`` with its dependencies inlined as CTEs."""
    raw = _raw()
    deps = _ordered(name, raw, [])
    if not deps:
        return raw[name]
    ctes = ",\n".join(f"{d} AS (\n{raw[d]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{raw[name]}\n)"


def reference_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every query with reference SQL."""
    raw = _raw()
    return {n: compose(n) for n, text in raw.items() if "Helper view" not in text.splitlines()[1 if _needs(text) else 0]}
