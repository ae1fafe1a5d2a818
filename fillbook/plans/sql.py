"""Build the DuckDB reference queries that define each job's expected output.

A statement reads the raw inputs by table name. It may also depend on other statements, which it
declares on its first line::

    -- uses: load_fills, load_balances
    -- uses: rebuild_trades with load_fills := downloaded_history

The second form evaluates the dependencies with one CTE overridden by another. ``NUMBER(text)`` is
a macro that parses a numeric string.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"-- uses: (.*?)(?: with (.*))?\n")
_NUMBER_MACRO = re.compile(r"NUMBER\(([^()]*)\)")
_PARSE_NUMBER_SQL = (
    r"CASE WHEN regexp_full_match(\1, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    r" AND isfinite(try_cast(\1 AS DOUBLE)) THEN try_cast(\1 AS DOUBLE) END"
)


def statement(name: str, *extra_dirs: Path) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: _NUMBER_MACRO.sub(
            _PARSE_NUMBER_SQL, path.read_text(encoding="utf-8")
        )
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }

    def add_cte(cte_name: str, ctes: dict[str, str]) -> None:
        if cte_name in ctes:
            return
        directive = _USES_DIRECTIVE.match(sql_by_name[cte_name])
        dependencies, overrides = (
            (directive[1].split(", "), directive[2]) if directive else ([], None)
        )
        scope = ctes
        if overrides:
            pairs = [pair.split(" := ") for pair in overrides.split(", ")]
            scope = {old: f"SELECT * FROM {new}" for old, new in pairs}
            for _, new in pairs:
                add_cte(new, ctes)
        for dependency in dependencies:
            add_cte(dependency, scope)
        scope[cte_name] = sql_by_name[cte_name]
        if overrides:
            ctes[cte_name] = _build_select(cte_name, scope)

    resolved_ctes: dict[str, str] = {}
    add_cte(name, resolved_ctes)
    return _build_select(name, resolved_ctes)


def _build_select(name: str, ctes: dict[str, str]) -> str:
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
