"""Helpers for writing a stream to a table with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marginbook.operators.stored_reports import StoredReport
from marginbook.sinks import KeyedTable, scratch_scope


@dataclass(frozen=True)
class StreamingTable:
    """A table and the streaming query that updates it. The table can be read at any time."""

    table: KeyedTable
    query: StreamingQuery

    def finish(self) -> DataFrame:
        """Process all available input, stop the query and return the table."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.table.read()


def start_table_stream(
    table: KeyedTable,
    updates: DataFrame,
    apply: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingTable:
    """Start a query that calls ``apply`` with each micro-batch of ``updates`` and its batch ID.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise it ends
    after processing the available input. The checkpoint is stored with the table, so a new query
    resumes where the previous one stopped. Any in-flight batch is then replayed, so ``apply`` must
    be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.root}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return StreamingTable(table, writer.start())


def start_report_stream(
    store: StoredReport, updates: DataFrame, interval: str | None
) -> StreamingTable:
    """Advance a report to its as-of date, then start applying a streaming aggregation's updates."""
    store.catch_up()
    return start_table_stream(
        store.report, updates, with_cached_batch(store.correct), interval
    )


def with_cached_batch(
    apply: Callable[[DataFrame], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``apply`` for ``foreachBatch``, caching the batch to avoid recomputing it per read."""

    def apply_to_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Evaluate every partition first to commit all state, even if ``apply`` skips some.
            batch_df.count()
            apply(batch_df)
        finally:
            batch_df.unpersist()

    return apply_to_cached
