"""Registry of queries and their reference SQL.

A query is a public function taking ``(spark, data_dir)`` in one of the modules below. Its reference
SQL is in the ``sql`` directory next to that module. The SQL targets DuckDB and favours simplicity
over scalability, so that it can serve as an independent check of the Spark code.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from doselake.analytics import malfunctions, output, parameters, quality, sketches
from doselake.learning import (
    change_points,
    fits,
    forecast,
    layouts,
    predictions,
    recommendations,
    salvage,
    states,
    templates,
)
from doselake.plans import (
    audits,
    completeness,
    deliveries,
    maintenance,
    rehearsals,
    stages,
)
from doselake.streaming import arrivals, messages, seams

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    *(rehearsals, stages, audits, deliveries, maintenance, completeness),
    *(arrivals, messages, seams),
    *(output, quality, malfunctions, parameters, sketches),
    *(fits, change_points, states, forecast, predictions),
    *(templates, layouts, salvage, recommendations),
)


def get_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL as one statement over the input tables, or None if absent.

    The SQL may reference shared CTEs in the package's top-level ``sql`` directory by file name.
    The required CTEs are prepended in a ``WITH`` clause.
    """
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    body = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``sql`` references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            cte_sql = sql_file.read_text(encoding="utf-8")
            ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes
