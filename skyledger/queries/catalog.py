"""Registry of built-in queries and the reference SQL that defines their expected results.

The SQL is written for DuckDB, over views named after the input tables. It shares no code with
the Spark plans, so the tests use it as an independent check. A file may start with a line
`-- uses: a, b` to include other SQL files as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "runs",
    "pages",
    "landing",
    "staging",
    "facts",
    "marts",
    "history",
    "series",
    "streams",
    "models",
)

_SQL_DIR = files("skyledger.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        import_module(f"skyledger.queries.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Build the query's reference SQL as a single statement, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
