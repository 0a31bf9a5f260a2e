"""Tests that a larger plan increases the task count rather than the task size."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginbook.jobs import JOBS
from marginbook.sources import SALES_PLAN, readers
from tests.support import (
    make_arrow_table,
    plan_row,
    override_settings,
    collect_values,
    write_tables,
)

FILES, ROWS_PER_FILE = 3, 100
# With these settings, one task processes the whole plan unless the job sets its own partitioning.
ONE_TASK = {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write a plan as 6 MB files, consisting mostly of random padding in a column no job reads."""
    runs = [
        {"run_id": month, "report_year": 2025, "as_of": date(2025, month, 1)}
        for month in range(1, 13)
    ]
    source_dir = write_tables(tmp_path_factory.mktemp("bulky"), report_runs=runs)
    plan_path = Path(source_dir, "sales_plan.parquet")
    plan_path.unlink()
    plan_path.mkdir()
    for part in range(FILES):
        articles = [f"{part}-{index}" for index in range(ROWS_PER_FILE)]
        rows = [
            plan_row(article, date(2025, 11, 3), revenue_plan=2) for article in articles
        ]
        padding = [random.Random(article).randbytes(60_000) for article in articles]
        padded_table = make_arrow_table(SALES_PLAN, rows).append_column(
            "noise", [padding]
        )
        pq.write_table(padded_table, plan_path / f"{part}.parquet")
    return source_dir


@pytest.fixture
def one_file_per_task(monkeypatch):
    """Fail any task that reads more plan rows than a single file contains."""
    original_conform = readers.conform
    max_rows = ROWS_PER_FILE

    def enforce_row_limit(batches):
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            if row_count > max_rows:
                raise MemoryError(f"one task has read {row_count} rows")
            yield batch

    def conform_with_row_limit(df, table):
        df = original_conform(df, table)
        return (
            df.mapInArrow(enforce_row_limit, df.schema) if table is SALES_PLAN else df
        )

    monkeypatch.setattr(readers, "conform", conform_with_row_limit)


@pytest.mark.usefixtures("one_file_per_task")
@pytest.mark.parametrize(
    "job",
    [
        "plan_consolidation",
        "stream_monthly_summary",
        "stream_weekly_summary",
        "plan_typed_load",
    ],
)
def test_large_plan_is_read_in_small_partitions(spark, bulky_dir, job):
    with override_settings(spark, ONE_TASK):
        result_df = JOBS[job](spark, bulky_dir)
    assert collect_values(result_df, "revenue_plan") == [(2,)] * FILES * ROWS_PER_FILE


def test_streaming_summary_uses_rocksdb_state_store(spark, bulky_dir, target):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with override_settings(spark, {provider_key: spark.conf.get(provider_key)}):
        spark.conf.unset(provider_key)
        JOBS["stream_monthly_summary"](spark, bulky_dir, target=target)
    (first_offset_file,) = Path(target).glob("**/checkpoint/offsets/0")
    assert "RocksDBStateStoreProvider" in first_offset_file.read_text()


@pytest.mark.parametrize("job", ["weekly_summary_backfill", "monthly_summary_backfill"])
def test_backfill_limits_rows_per_task_to_about_one_run(spark, bulky_dir, job):
    with override_settings(
        spark, ONE_TASK | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        runs_df = JOBS[job](spark, bulky_dir)
    tasks_df = runs_df.selectExpr(
        "regexp_extract(input_file_name(), '/part-([0-9]+)') AS task"
    )
    rows_per_task = [
        count for (count,) in collect_values(tasks_df.groupBy("task").count(), "count")
    ]
    assert sum(rows_per_task) == 12 * FILES * ROWS_PER_FILE
    assert max(rows_per_task) < 2 * FILES * ROWS_PER_FILE
