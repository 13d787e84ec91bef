"""Reference SQL definitions of the jobs' outputs.

The ``.sql`` file next to a job implements the same logic as simply as possible, without optimizing for scale. The
files use the DuckDB dialect and the original source table names. Analysts read them to see how a metric is defined;
the tests run them to validate the Spark code.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its transitive ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = definition_files()[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
