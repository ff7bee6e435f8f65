"""Registry for looking up built-in plans by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from spendlake.plans.audits import queries as audits
from spendlake.plans.estimates import queries as estimates
from spendlake.plans.ingest import queries as ingest
from spendlake.plans.maintenance import queries as maintenance
from spendlake.plans.modelling import queries as modelling
from spendlake.plans.reports import queries as reports
from spendlake.plans.steps import checking, figures, merging, reading
from spendlake.plans.streams import queries as streams

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingest,
    reports,
    audits,
    maintenance,
    streams,
    estimates,
    modelling,
    reading,
    checking,
    merging,
    figures,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
