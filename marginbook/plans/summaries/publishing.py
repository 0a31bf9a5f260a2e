"""Write-audit-publish for summaries: stage them, check for unparseable cells, then swap tables."""

import logging
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, expr

from marginbook.sinks import StoredTable, Version, point_table_at

SCHEMA = "analytics"

# The planners' display names for the summaries' key columns.
KEY_TITLES = {
    "plan_year": "год",
    "plan_month": "мес",
    "week": "нед",
    "article": "артикул",
    "subject": "предмет",
}

log = logging.getLogger(__name__)

# Jobs in different threads may publish to the same table; each must read back its own version.
_table_swap_lock = threading.Lock()


class UnparseableCellsError(ValueError):
    """Raised in strict mode when numbers or dates can't be parsed. Nothing is published."""

    def __init__(self, table: str, counts: dict[str, int]):
        super().__init__(
            f"{table} has unreadable cells: {counts}; unreadable_cells lists them"
        )
        self.table = table
        self.counts = counts


class UnparseableCellCounter:
    """Counts unparseable cells with an observation on ``rows``, avoiding a separate scan."""

    def __init__(self, parsed_plan: DataFrame, conditions: dict[str, str]):
        self._readings = parsed_plan
        self._counters = [
            expr(f"count_if({condition}) {name}")
            for name, condition in conditions.items()
        ]
        self._observation = Observation()
        self.rows = parsed_plan.observe(self._observation, *self._counters)

    def counts(self) -> dict[str, int]:
        """Return the nonzero counts by column. Blocks until an action on ``rows`` completes."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            # Spark drops a stage that turns out to be empty, and its observation with it.
            counts = self._readings.agg(*self._counters).first().asDict()
        return {name: count for name, count in counts.items() if count}


@dataclass(frozen=True)
class PendingSummary:
    """A summary whose query is defined but not yet executed."""

    table: str
    keys: Sequence[str]
    rows: DataFrame
    unreadable: UnparseableCellCounter

    @property
    def order(self) -> list[Column]:
        return [asc_nulls_last(key) for key in self.keys]

    def titled(self, enabled: bool = True) -> Self:
        """Return a copy with keys renamed to the `KEY_TITLES` dashboards use, if ``enabled``."""
        display_names = KEY_TITLES if enabled else {}
        keys = [display_names.get(key, key) for key in self.keys]
        return replace(
            self, keys=keys, rows=self.rows.withColumnsRenamed(display_names)
        )


def publish(
    summaries: Sequence[PendingSummary],
    target: str,
    strict: bool = False,
    schema: str = SCHEMA,
) -> list[DataFrame]:
    """Replace each summary's table in ``schema`` and return the tables ordered by their keys.

    No table is swapped until all are staged and validated. Unparseable cells are treated as blank,
    and their counts are logged and saved in the version metadata. If ``strict``, they raise
    `UnparseableCellsError` instead and the existing tables are left unchanged.

    Each file is sorted so that lookups can skip Parquet pages. A directory of files can't preserve
    a global order, so that sort is deferred until a table is read in order.
    """
    spark = summaries[0].rows.sparkSession
    stored_tables = {
        summary.table: StoredTable(spark, f"{target}/{summary.table}")
        for summary in summaries
    }

    def stage(summary: PendingSummary) -> Version:
        return stored_tables[summary.table].stage(
            summary.rows.sortWithinPartitions(summary.order)
        )

    # Write concurrently so that one summary can use the cores left idle by another's final tasks.
    with ThreadPoolExecutor(len(summaries)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage), summary)
            for summary in summaries
        ]
    versions = [future.result() for future in futures]
    unparseable_counts = [_check_parseable(summary, strict) for summary in summaries]
    with _table_swap_lock:
        for (table, stored_table), version, counts in zip(
            stored_tables.items(), versions, unparseable_counts
        ):
            stored_table.versions.commit(version, unreadable_cells=counts)
            point_table_at(spark, f"{schema}.{table}", version, home=target)
        return [
            spark.table(f"{schema}.{summary.table}").orderBy(summary.order)
            for summary in summaries
        ]


def _check_parseable(summary: PendingSummary, strict: bool) -> dict[str, int]:
    counts = summary.unreadable.counts()
    if counts and strict:
        raise UnparseableCellsError(summary.table, counts)
    if counts:
        log.warning("%s took unreadable cells as blank: %s", summary.table, counts)
    return counts
