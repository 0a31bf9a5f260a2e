"""Shared model utilities: time-based train/test splitting and model persistence."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from marginbook.period import ReportPeriod
from marginbook.sinks import Versions

HORIZON_DAYS = 14


@dataclass(frozen=True)
class BacktestPeriod:
    """A range of weekly forecast origins (Mondays). Training uses only data before the first."""

    first_origin: date
    last_origin: date

    @classmethod
    def ending(cls, period: ReportPeriod, weeks: int = 9) -> Self:
        """Build a backtest from the latest Mondays whose forecast horizon is fully observed."""
        cutoff = period.days_ago(HORIZON_DAYS + 1)
        last_origin = cutoff - timedelta(days=cutoff.weekday())
        return cls(last_origin - timedelta(weeks=weeks - 1), last_origin)

    @property
    def end(self) -> date:
        """The exclusive end date of the last origin's forecast horizon."""
        return self.last_origin + timedelta(days=HORIZON_DAYS + 1)

    def training_rows(self, examples: DataFrame, last_day: int) -> DataFrame:
        """Return the examples whose label was known before the first origin.

        A label is complete ``last_day`` days after the example's ``origin``.
        """
        return examples.where(
            col("origin") < self.first_origin - timedelta(days=last_day)
        )

    def trial_rows(self, examples: DataFrame) -> DataFrame:
        return examples.where(
            col("origin").between(self.first_origin, self.last_origin)
        )


def feature_vector(expressions: list[str]) -> Column:
    """Assemble SQL expressions into a Spark ML feature vector."""
    return array_to_vector(
        expr(f"array({', '.join(expressions)})").cast("array<double>")
    )


def save_and_load[M: Model](spark: SparkSession, model: M, root: str) -> M:
    """Save a model as the latest version under ``root`` and reload it.

    Scoring with the reloaded copy guarantees that the evaluated model is the persisted one.
    """
    versions = Versions(spark, root)
    version = versions.begin()
    model.save(version.data)
    versions.commit(version)
    return load_model(spark, type(model), root)


def load_model[M: Model](spark: SparkSession, model_class: type[M], root: str) -> M:
    """Load the latest model version saved under ``root``."""
    return model_class.load(Versions(spark, root).newest().data)
