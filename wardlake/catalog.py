"""Registry of all queries by name. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import queries as analytics
from wardlake.identity import queries as identity
from wardlake.models import queries as models
from wardlake.monitoring import queries as monitoring
from wardlake.plans import queries as plans
from wardlake.quality import queries as quality
from wardlake.sources.lake import Lake
from wardlake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, monitoring, identity, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the query's full docstring."""
    return inspect.getdoc(QUERIES[name])


def get_query_summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return get_query_description(name).splitlines()[0]


def options(name: str) -> dict[str, object]:
    """Return the query's optional parameters and their default values."""
    _, _, *optional_params = inspect.signature(QUERIES[name]).parameters.values()
    return {param.name: param.default for param in optional_params}


def run_query(
    spark: SparkSession, name: str, data_dir: str, raw_options: Mapping[str, str]
) -> DataFrame:
    """Run a query by name, parsing its string options as numbers, ISO dates and timestamps, or paths."""
    defaults = options(name)

    def parse_option(key: str, value: str) -> object:
        if key not in defaults:
            raise ValueError(
                f"{name} has no option {key}; it has: {', '.join(defaults) or 'none'}"
            )
        if key == "lake":
            return Lake(spark, value)
        default = defaults[key]
        if isinstance(default, date):
            return default.fromisoformat(value)
        return value if default is None else type(default)(value)

    return QUERIES[name](
        spark,
        data_dir,
        **{key: parse_option(key, value) for key, value in raw_options.items()},
    )
