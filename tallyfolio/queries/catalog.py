"""Look up the built-in queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable, Collection
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

GROUPS = (
    "jobs",
    "ingestion",
    "staging",
    "marts",
    "checks",
    "audits",
    "reports",
    "risk",
    "accounting",
    "models",
    "streams",
)


def get_group_queries(group: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a group's queries, keyed by name, in definition order."""
    module = import_module(f"{__package__}.{group}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for group in GROUPS
        for name, query in get_group_queries(group).items()
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by name. A file may reference another as a table."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }


def build_standalone_sql(name: str, exclude: Collection[str] = ()) -> str:
    """Build one DuckDB statement over the input tables, with the SQL files it depends on included as CTEs.

    A file can use ``{{other}}`` to re-evaluate another query against relations that it has redefined.
    Those relations are passed as ``exclude``, so their own SQL files are omitted.
    """
    definitions, ctes = sql_definitions(), {}

    def add_cte(query_name: str) -> None:
        sql = definitions[query_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                dependency in definitions
                and dependency not in ctes
                and dependency not in exclude
            ):
                add_cte(dependency)
        local_cte_names = re.findall(r"(\w+) AS \(", sql)
        sql = re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: build_standalone_sql(match[1], local_cte_names),
            sql,
        )
        ctes[query_name] = f"{query_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
