"""Built-in jobs. Each takes ``(spark, data_dir)``, reads the input tables and returns its result.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that split the catalog take its ``settings``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starcast.plans import (
    auditing,
    fitting,
    judging,
    loading,
    preparing,
    profiling,
    replaying,
    reporting,
    scoring,
    updating,
)

JOB_MODULES = (
    loading,
    auditing,
    preparing,
    profiling,
    reporting,
    fitting,
    scoring,
    judging,
    updating,
    replaying,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and not name.startswith("_")
    }
