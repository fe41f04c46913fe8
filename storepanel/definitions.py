"""Reference SQL queries that define each job's output, in the DuckDB dialect.

The queries live in the ``sql`` directories next to the jobs and read each input from a view of the
same name. A first line of ``-- uses: a, b`` declares dependencies, which are included as CTEs.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Traversable]:
    """Return a mapping from query name to SQL file."""
    return {
        file.name.removesuffix(".sql"): file
        for package in ("plans", "streaming")
        for file in files("storepanel").joinpath(package, "sql").iterdir()
    }


def sql_definition(name: str) -> str:
    """Return runnable SQL for the named query, with its transitive dependencies as CTEs."""
    sql_files = find_sql_files()
    ordered_queries: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_with_dependencies(dependency.strip())
        ordered_queries.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in ordered_queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
