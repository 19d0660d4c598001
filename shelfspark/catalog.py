"""Registry of all queries, jobs and streams, with their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from shelfspark.jobs import (
    dashboard,
    dictionaries,
    end_to_end,
    evaluation,
    exchange,
    ingest,
    recommendations,
    review_tables,
    training,
    updates,
    upkeep,
)
from shelfspark.plans import books, new_readers, quality, ratings, reviews
from shelfspark.plans import serving as serving_plans
from shelfspark.streaming import deliveries, figures, serving

_MODULES = (
    *(quality, books, reviews, ratings, new_readers, serving_plans),
    *(ingest, dashboard, training, recommendations, end_to_end),
    *(dictionaries, upkeep, evaluation, updates, exchange, review_tables),
    *(deliveries, figures, serving),
)


def discover_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }


COMMANDS = discover_commands(*_MODULES)


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query over the input tables that is equivalent to the command ``name``, if there is one.

    The query favors clarity over speed, and the tests validate the command's output against it.
    """
    package = COMMANDS[name].__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in one statement with the CTEs shared by the reference queries, such as ``books``."""
    shared_ctes = (resources.files("shelfspark") / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"
