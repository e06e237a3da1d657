"""Plan discovery, parameter parsing and reference SQL loading."""

from __future__ import annotations

import datetime as dt
import inspect
import re
from collections.abc import Callable, Iterable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tenorbook.plans import (
    customer_care,
    live,
    loading,
    portfolio,
    predictions,
    quality,
    receivables,
    reporting,
    updates,
)

PLAN_MODULES = (
    loading,
    quality,
    portfolio,
    receivables,
    customer_care,
    reporting,
    updates,
    live,
    predictions,
)

Plan = Callable[..., DataFrame]

_SQL_FOLDER = resources.files(__package__) / "sql"
_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": lambda text: bool(["false", "true"].index(text.lower())),
    "dt.date": dt.date.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
}


def discover_plans(modules: Iterable[ModuleType] = PLAN_MODULES) -> dict[str, Plan]:
    """Return all plans by name, in module order. A plan is a public function whose first parameter is ``spark``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:1] == ["spark"]
    }


def get_plan_parameters(plan: Plan) -> dict[str, inspect.Parameter]:
    """Return a plan's parameters, excluding ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(plan).parameters.items())[2:])


def parse_parameters(plan: Plan, assignments: Iterable[str]) -> dict[str, object]:
    """Parse plan arguments from strings such as ``as_of=2025-06-30`` or ``columns=status,currency``."""
    parameters, parsed = get_plan_parameters(plan), {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        if key not in parameters:
            raise ValueError(
                f"{plan.__name__} has no parameter {key!r}; it has: {', '.join(parameters) or 'none'}."
            )
        parsed[key] = _PARSERS[parameters[key].annotation.removesuffix(" | None")](
            raw_value
        )
    return parsed


def expand_shared_ctes(sql: str) -> str:
    """Replace each ``${name}`` with the common table expressions in ``sql/shared/<name>.sql``."""

    def resolve_placeholder(match: re.Match[str]) -> str:
        return expand_shared_ctes(
            (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text("utf-8").rstrip()
        )

    return re.sub(r"\$\{(\w+)\}", resolve_placeholder, sql)


def load_reference_sql(plan_name: str) -> str | None:
    """Load a plan's equivalent DuckDB SQL over the book's tables, or return None if it has no exact result."""
    sql_file = _SQL_FOLDER / f"{plan_name}.sql"
    return (
        expand_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
