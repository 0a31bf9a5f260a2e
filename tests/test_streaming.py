"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook import DEFAULT_PERIOD, ReportPeriod, streaming
from marginbook.plans.loading.merges import open_edit_quarantine
from marginbook.sources import PLAN_CHANGES, SALES_PLAN, stream_table
from marginbook.streaming.alerts import start_low_stock_stream
from marginbook.streaming.editing import start_sessions_stream
from marginbook.streaming.upserts import start_plan_edits_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    change_row,
    run_reference_query,
    plan_row,
    crash_at_commit,
    collect_values,
)


def write_source_file(source_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Atomically add a file to a source table by writing to a hidden name, then renaming."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        ("stream_monthly_summary", "sales_plan", "summary"),
        ("stream_weekly_summary", "sales_plan", "summary"),
        ("stream_low_stock_alerts", "sales_plan", "summary"),
        ("stream_subject_ad_share", "sales_plan", "live_ad_share"),
        ("stream_plan_upserts", "plan_changes", "rows"),
        ("stream_change_activity", "plan_changes", "live_change_activity"),
        ("stream_edit_sessions", "plan_changes", "sessions"),
        ("stream_sheet_upserts", "plan_sheets", "rows"),
    ],
)
def test_stream_matches_batch_with_out_of_order_rows_and_crashes(
    spark, awkward_dir, tmp_path, job, source, last_table
):
    shutil.copy(f"{awkward_dir}/product_directory.parquet", tmp_path)
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    shuffled_indices = random.Random(5).sample(range(rows.num_rows), k=rows.num_rows)

    def run_stream():
        return getattr(streaming, job)(
            spark, str(tmp_path), target=str(tmp_path / "target")
        )

    for batch_index, crash_after_commit in enumerate([True, False, True]):
        write_source_file(tmp_path, source, rows.take(shuffled_indices[batch_index::3]))
        with crash_at_commit(last_table, crash_after_commit):
            run_stream()
        result_df = run_stream()
    assert_same_rows(result_df, run_reference_query(job, awkward_dir))
    assert_same_rows(run_stream(), result_df)


@pytest.mark.parametrize(
    "job", ["monthly_summary", "weekly_summary", "low_stock_alerts", "subject_ad_share"]
)
def test_restart_on_later_date_does_not_reprocess_files(
    spark, awkward_dir, tmp_path, job
):
    def run_stream(period):
        return getattr(streaming, f"stream_{job}")(
            spark, str(tmp_path), period, f"{tmp_path}/out"
        )

    shutil.copy(f"{awkward_dir}/product_directory.parquet", tmp_path)
    rows = pq.read_table(f"{awkward_dir}/sales_plan.parquet")
    write_source_file(tmp_path, "sales_plan", rows)
    run_stream(ReportPeriod(2025, DEFAULT_PERIOD.days_ago(2)))
    (processed_file,) = (tmp_path / "sales_plan.parquet").iterdir()
    pq.write_table(rows[:0], processed_file)
    assert_same_rows(
        run_stream(DEFAULT_PERIOD), run_reference_query(f"stream_{job}", awkward_dir)
    )


def test_running_query_creates_updates_and_clears_alert(spark, tmp_path, target):
    (tmp_path / "sales_plan.parquet").mkdir()
    plan_df = stream_table(spark, str(tmp_path), SALES_PLAN)
    stream = start_low_stock_stream(
        plan_df, DEFAULT_PERIOD, target, interval="100 milliseconds"
    )

    def ingest_and_get_alerts(day, stock):
        row = plan_row("A", date(2025, 10, day), stock_text=stock, sales_units=5)
        write_source_file(tmp_path, "sales_plan", make_arrow_table(SALES_PLAN, [row]))
        stream.query.processAllAvailable()
        return collect_values(stream.table.read(), "severity", "week_units")

    try:
        assert ingest_and_get_alerts(12, "9") == [("low", 5)]
        assert ingest_and_get_alerts(14, "0") == [("out", 10)]
        assert ingest_and_get_alerts(13, "500") == [("out", 15)]
        assert ingest_and_get_alerts(15, "—") == [("out", 15)]
        assert ingest_and_get_alerts(15, "40") == []
    finally:
        stream.query.stop()


def test_processes_backlog_in_micro_batches_and_deduplicates_quarantine(
    spark, tmp_path, target
):
    row = plan_row("A", date(2025, 10, 1))
    invalid_edit = change_row(1, 0, "upsert", plan_row("A", "never"))
    for edit in (change_row(2, 9, "delete", row), change_row(3, 5, "upsert", row)):
        write_source_file(
            tmp_path,
            "plan_changes",
            make_arrow_table(PLAN_CHANGES, [edit, invalid_edit]),
        )
    changes_df = stream_table(spark, str(tmp_path), PLAN_CHANGES, files_per_batch=1)
    stream = start_plan_edits_stream(changes_df, target)
    assert collect_values(stream.finish(), "change_id", "is_deleted") == [(2, True)]
    assert len(stream.query.recentProgress) == 2
    assert collect_values(open_edit_quarantine(spark, target).read(), "reason") == [
        ("bad_date",)
    ]


def test_late_change_merges_two_sessions(spark, tmp_path, target):
    def ingest_and_get_sessions(*minutes):
        edits = [
            change_row(m, m, "upsert", plan_row(f"A{m % 2}", None), editor_id=1)
            for m in minutes
        ]
        write_source_file(
            tmp_path, "plan_changes", make_arrow_table(PLAN_CHANGES, edits)
        )
        changes_df = stream_table(spark, str(tmp_path), PLAN_CHANGES)
        sessions_df = start_sessions_stream(changes_df, target).finish()
        return collect_values(sessions_df, "session_start", "changes", "articles")

    def ts(hour, minute):
        return datetime(2025, 10, 20, hour, minute)

    assert ingest_and_get_sessions(0, 60, 91) == [
        (ts(0, 0), 1, 1),
        (ts(1, 0), 1, 1),
        (ts(1, 31), 1, 1),
    ]
    assert ingest_and_get_sessions(30, 60) == [(ts(0, 0), 3, 1), (ts(1, 31), 1, 1)]
