"""Registry of the jobs available to the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise.plans.evaluation import jobs as evaluation
from tillwise.plans.exports import jobs as exports
from tillwise.plans.incremental import jobs as incremental
from tillwise.plans.ledger import jobs as ledger
from tillwise.plans.market_basket import jobs as market_basket
from tillwise.plans.prediction import jobs as prediction
from tillwise.plans.recommending import jobs as recommending
from tillwise.plans.reporting import jobs as reporting
from tillwise.plans.runs import jobs as runs
from tillwise.plans.similarity import jobs as similarity
from tillwise.streaming import deliveries, feed, shop_front

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    runs,
    exports,
    ledger,
    reporting,
    prediction,
    market_basket,
    similarity,
    recommending,
    evaluation,
    incremental,
    feed,
    shop_front,
    deliveries,
)


def get_retail_jobs() -> dict[str, Job]:
    """Return all retail jobs, keyed by name."""
    return discover_jobs(*_JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:1] == ["spark"]
    }
