"""The three studies (sales, product, market) composed from the operators."""

from importlib import resources


def check_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns over the raw tables, used to test the Spark jobs."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    """Names of the queries that have a checking SQL statement."""
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
