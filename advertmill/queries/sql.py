"""Independently written DuckDB reference SQL, used to verify the query results.

Each statement is a '.sql' file next to its query. An optional first line such as `-- uses: a, b`
declares the other statements it reads as tables.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def load_sql_statements() -> dict[str, str]:
    """Load all statements by name, inlining dependencies so each needs only the input tables."""
    statements = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
    return {
        name: with_dependencies(sql, statements)
        for name, sql in sorted(statements.items())
    }


def with_dependencies(statement: str, statements_by_name: dict[str, str]) -> str:
    """Prepend a statement's direct and transitive dependencies as materialized CTEs."""
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        if sql.startswith(_DEPENDENCY_PREFIX):
            for name in (
                sql.partition("\n")[0]
                .removeprefix(_DEPENDENCY_PREFIX)
                .replace(",", " ")
                .split()
            ):
                collect_dependencies(statements_by_name[name])
                dependencies[name] = statements_by_name[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
