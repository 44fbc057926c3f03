"""Registry of queries by name. A query is a public function taking ``(spark, data_dir)`` in a ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cyclemart.analytics import queries as analytics
from cyclemart.dashboards import queries as dashboards
from cyclemart.features import queries as features
from cyclemart.ingestion import queries as ingestion
from cyclemart.marts import queries as marts
from cyclemart.plans import queries as plans
from cyclemart.quality import queries as quality
from cyclemart.staging import queries as staging
from cyclemart.streaming import queries as streaming
from cyclemart.vault import queries as vault

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        plans,
        ingestion,
        quality,
        staging,
        vault,
        marts,
        dashboards,
        features,
        analytics,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
