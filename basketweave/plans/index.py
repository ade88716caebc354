"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketweave.plans import (
    advice,
    associations,
    counting,
    estimates,
    files,
    graph,
    learned,
    quality,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    files,
    counting,
    upkeep,
    advice,
    quality,
    associations,
    streams,
    graph,
    estimates,
    learned,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(plan: Plan) -> str | None:
    """Return the DuckDB reference query for ``plan``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
