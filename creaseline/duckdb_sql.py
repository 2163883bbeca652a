"""DuckDB reference SQL for each query, written independently of the Spark plans.

Each statement is stored in the `sql` directory of its query's package. Leading `-- uses: a, b` lines declare
dependencies on other statements, which are included as CTEs. The tests compare every query with its reference SQL.
"""

from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"
STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    if name in sql_by_name:
        return
    sql = STATEMENT_FILES[name].read_text(encoding="utf-8")
    while sql.startswith(DEPENDENCY_PREFIX):
        first_line, sql = sql.split("\n", 1)
        for dependency in first_line.removeprefix(DEPENDENCY_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), sql_by_name)
    sql_by_name[name] = sql


def statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
