"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadbeat.plans import (
    areas,
    audits,
    commutes,
    conditions,
    features,
    incidents,
    ingest,
    live,
    models,
    network,
    speeds,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingest,
    features,
    live,
    audits,
    conditions,
    incidents,
    speeds,
    areas,
    commutes,
    network,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by names such as ``audits.frozen_runs``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query (``<PLAN_NAME>_SQL`` in its module), or ``None`` if undefined."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
