"""Registry of all reports and jobs by name, with the reference SQL that defines their expected output."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyloom import streaming
from tallyloom.plans import (
    bank,
    delivery,
    maintenance,
    restaurant,
    retail,
    subscriptions,
    web,
    weekly_sales,
    wholesale,
)

Query = Callable[..., DataFrame]

PACKAGES = (
    restaurant,
    delivery,
    subscriptions,
    weekly_sales,
    bank,
    web,
    retail,
    wholesale,
    maintenance,
    streaming,
)
QUERIES: dict[str, Query] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the source tables, or None if it has none.

    The SQL lives in the `sql` directory next to the query and favors obvious correctness over scalability.
    That directory's `shared.sql` holds the common table expressions shared by its statements.
    DuckDB uses floating-point division, so quotients are cast to nine decimal places before the final rounding.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_dir = resources.files(package) / "sql"
    query_file = sql_dir / f"{query.__name__}.sql"
    shared_file = sql_dir / "shared.sql"
    if not query_file.is_file():
        return None
    body = query_file.read_text(encoding="utf-8")
    return (
        f"{shared_file.read_text(encoding='utf-8')}SELECT * FROM (\n{body})"
        if shared_file.is_file()
        else body
    )
