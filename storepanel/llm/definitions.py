"""Reference SQL definitions of the corpus queries, in the DuckDB dialect."""

from importlib.resources import files


def sql_definition(name: str) -> str:
    """Load the query ``sql/<name>.sql``, which expects a view named after each input table."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
