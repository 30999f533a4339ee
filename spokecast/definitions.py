"""Reference implementations of the jobs, written in plain DuckDB SQL over the input tables.

The statements live in the ``sql`` directories next to the jobs. They favour naive formulations,
such as comparing all pairs of stations, so that they validate the jobs without sharing their
optimizations. A ``-- uses: a, b`` directive declares the statements that a statement depends on.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including shared intermediate steps."""
    return sorted(_SQL_FILES)


def build_sql(name: str) -> str:
    """Build a single query for the named statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
