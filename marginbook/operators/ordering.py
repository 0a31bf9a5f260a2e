"""Ranking, lag/lead and running totals over groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from marginbook.operators.skew import join_skewed
from marginbook.sinks import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark plans the filter as a partial window group limit: each map task keeps only its local top
    rows, so at most ``n`` rows per task and group are shuffled, regardless of group size. This
    optimization applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Ordered groups split into similarly sized range partitions, for windows too large for a task.

    Window functions run within each partition. Values carried over from a group's other partitions
    are computed from one summary row per partition. Only groups that span a partition boundary need
    them, so there are fewer carry-over rows than partitions, and they are broadcast.
    """

    keys: list[str]
    order: list[str]
    _sliced: DataFrame
    _extended: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition ``df`` by ``keys`` and ascending ``order``.

        The ``keys`` must be non-null and, together with ``order``, uniquely identify a row.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        # Range boundaries are sampled, so materialize the result before anything depends on them.
        materialized = materialize(partitioned)
        return cls(list(keys), list(order), materialized, materialized)

    @property
    def rows(self) -> DataFrame:
        return self._extended.drop("_slice")

    def where(self, condition: Column) -> Self:
        """Filter rows, preserving their partition IDs. Later windows see only the matching rows."""
        filtered = materialize(self._extended.where(condition))
        return replace(self, _sliced=filtered, _extended=filtered)

    def with_previous(self, name: str, *columns: str) -> Self:
        """Add a struct of the previous row's columns; null on a group's first row."""
        value = struct(*columns)
        last_value = max_by(value, struct(*self.order))
        local_lag = lag(value).over(self._inside_slice())
        return self._with(
            name, coalesce(local_lag, "_carried"), last_value, lag("_summary")
        )

    def with_next(self, name: str, *columns: str) -> Self:
        """Add a struct of the next row's columns; null on a group's last row."""
        value = struct(*columns)
        first_value = min_by(value, struct(*self.order))
        local_lead = lead(value).over(self._inside_slice())
        return self._with(
            name, coalesce(local_lead, "_carried"), first_value, lead("_summary")
        )

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the per-group cumulative sum of a non-null value, including the current row."""
        local_total = F.sum(value).over(self._inside_slice())
        total = local_total + coalesce("_carried", lit(0))
        return self._with(
            name, total, F.sum(value), F.sum("_summary"), earlier_slices=True
        )

    def with_row_number(self, name: str) -> Self:
        return self.with_running_total(name, lit(1))

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _with(
        self,
        name: str,
        value: Column,
        summary: Column,
        carry: Column,
        earlier_slices: bool = False,
    ) -> Self:
        partition_key = [*self.keys, "_slice"]
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        if earlier_slices:
            summary_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = (
            self._sliced.groupBy(partition_key)
            .agg(summary.alias("_summary"))
            .select(*partition_key, carry.over(summary_window).alias("_carried"))
            .where("_carried IS NOT NULL")
        )
        joined = self._extended.join(broadcast(carry_over), partition_key, "left")
        return replace(self, _extended=joined.withColumn(name, value).drop("_carried"))


def median_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact median of each group with a non-null value. ``keys`` must be non-null.

    Even-sized groups use the mean of the two middle values, and decimals stay decimals. Spark's
    built-in median holds a whole group in memory; this counts the occurrences of each value and
    ranks them across range partitions instead.
    """
    counts = materialize(
        df.where(isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("_total"))
    ranked = RangePartitionedGroups.of(counts, keys, [value_col]).with_running_total(
        "_through", col("count")
    )
    is_middle = expr("_total BETWEEN 2 * (_through - count) AND 2 * _through")
    # Force a sort-merge join: repeated keys compress so well that Spark would otherwise broadcast
    # the totals of millions of groups.
    middle_values = join_skewed(ranked.rows, totals.hint("merge"), keys).where(
        is_middle
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(value_col))
