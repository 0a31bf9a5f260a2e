"""Registry of jobs by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marginbook import models, streaming
from marginbook.plans import (
    advertising,
    assortment,
    attainment,
    demand,
    history,
    loading,
    quality,
    stock,
    summaries,
)

JOB_MODULES = (
    summaries,
    loading,
    quality,
    attainment,
    stock,
    advertising,
    assortment,
    history,
    demand,
    streaming,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
