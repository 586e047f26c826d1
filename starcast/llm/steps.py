"""Materialization of intermediate results for jobs with multiple shuffles."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.scratch import materialize_with_metrics, spool

# While a step runs, Spark splits skewed join keys across several tasks. When the step ends, its
# shuffle files are released immediately instead of at a later garbage collection.
_STEP_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
)

_settings_lock = threading.Lock()
_running_steps: Counter[SparkSession] = Counter()
_enabled_settings: dict[SparkSession, list[str]] = {}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss."""
    with _step_settings(rows.sparkSession):
        return spool(rows)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the number of rows matching ``condition``."""
    materialized_df, metrics = materialize_with_metrics(
        rows, store, count=F.count_if(F.expr(condition))
    )
    return materialized_df, metrics["count"]


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Enable the settings for a session's first concurrent step, and restore them after its last."""
    with _settings_lock:
        if spark not in _enabled_settings:
            _enabled_settings[spark] = [
                key for key in _STEP_SETTINGS if spark.conf.get(key) != "true"
            ]
            for name in _enabled_settings[spark]:
                spark.conf.set(name, "true")
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                for name in _enabled_settings.pop(spark):
                    spark.conf.set(name, "false")
