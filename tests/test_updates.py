"""Tests that persisted tables reach the same state regardless of batching, reruns or crashes."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from marginbook import DEFAULT_PERIOD
from marginbook.plans.loading import sheets_to_monthly_summary
from marginbook.plans.loading.merges import (
    open_edit_quarantine,
    merge_plan_changes,
)
from marginbook.plans.loading.month_grid import export_grid, build_month_grid, read_grid
from marginbook.plans.loading.previews import preview_uploads
from marginbook.plans.loading.sheets import import_sheets, open_line_quarantine
from marginbook.plans.loading.typed_plan import load_typed_plan
from marginbook.plans.summaries import backfill
from marginbook.plans.summaries.restatements import find_restatements
from marginbook.sinks import KeyedTable, PartitionedTable, Versions
from marginbook.sources import (
    PLAN_CHANGES,
    PLAN_SHEETS,
    PRODUCT_DIRECTORY,
    REPORT_RUNS,
    SALES_PLAN,
    read_table,
)
from tests.support import (
    assert_same_rows,
    change_row,
    make_directory_df,
    run_reference_query,
    make_source_df,
    make_plan_df,
    plan_row,
    crash_at_commit,
    collect_values,
)

PLAN = [
    plan_row("A", date(2025, 1, 31), margin_plan=10, run_rate_text="1"),
    plan_row("A", date(2025, 2, 1), margin_plan=20, run_rate_text="2"),
    plan_row("A", date(2025, 2, 10), margin_plan=30, run_rate_text="3"),
    plan_row("A", date(2025, 2, 17), margin_plan=50, run_rate_text="5"),
    plan_row("A", date(2025, 5, 5), margin_plan=40, run_rate_text="4"),
    plan_row("B", date(2025, 2, 10), margin_plan=7, run_rate_text="7"),
]
EDITS = [
    change_row(1, 0, "delete", plan_row("A", "31.1.2025")),
    change_row(
        2, 0, "upsert", plan_row("A", date(2025, 2, 17), plan_month=3, margin_plan=150)
    ),
]


@pytest.fixture
def upserted(monkeypatch):
    """Capture the last DataFrame upserted into each table, keyed by table name."""
    last_upserts = {}
    original_upsert = KeyedTable.upsert

    def recording_upsert(table, df, **options):
        last_upserts[Path(table.root).name] = df
        original_upsert(table, df, **options)

    monkeypatch.setattr(KeyedTable, "upsert", recording_upsert)
    return last_upserts


def test_restatements_include_removed_changed_and_added_months(spark):
    plan_df = make_plan_df(spark, PLAN)
    changes_df = make_source_df(spark, PLAN_CHANGES, EDITS)
    margins_df = find_restatements(plan_df, changes_df, DEFAULT_PERIOD).where(
        "figure = 'margin_plan'"
    )
    restatements = collect_values(margins_df, "plan_month", "published", "restated")
    assert restatements == [(1, 10, None), (2, 100, 50), (3, None, 150)]


def test_preview_includes_files_with_no_changes(spark):
    texts = ["артикул;дата\nC;1.1.2025", "артикул;дата\nC;1.1.2025", "no titles", None]
    files = [
        {
            "file_id": index,
            "uploaded_at": datetime(2025, 10, 20, index),
            "file_text": text,
        }
        for index, text in enumerate(texts)
    ]
    preview_df = preview_uploads(
        make_plan_df(spark, PLAN), make_source_df(spark, PLAN_SHEETS, files)
    )
    assert collect_values(preview_df, "file_id", "days_added") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_stale_upsert_does_not_restore_deleted_day(spark, target):
    plan_df = make_plan_df(spark, PLAN[:1] * 2)
    invalid_edits = [
        change_row(3, 0, "upsert", plan_row(None, "1.1.2025")),
        change_row(4, 0, "delete", plan_row("A", "31.2.2025")),
        change_row(5, 0, "comment", plan_row(None, None)),
    ]
    for batch in (
        [EDITS[0], *invalid_edits, *invalid_edits],
        [change_row(9, -1, "upsert", PLAN[0]), *invalid_edits],
    ):
        assert merge_plan_changes(
            plan_df, make_source_df(spark, PLAN_CHANGES, batch), target
        ).isEmpty()
    quarantined = collect_values(
        open_edit_quarantine(spark, target).read(), "change_id", "reason"
    )
    assert quarantined == [(3, "no_article"), (4, "bad_date")]


def test_backfill_resumes_and_overwrites_individual_runs(
    spark, target, monkeypatch, caplog
):
    monkeypatch.setattr(backfill, "RUNS_PER_PASS", 2)
    year_by_run_id = {1: 2023, 2: 2025, 3: 2025, 4: None}
    requests = [
        {"run_id": run_id, "report_year": year, "as_of": date(2025, 6, 1)}
        for run_id, year in year_by_run_id.items()
    ]
    run_id_batches = []

    def run_backfill(rows, rerun_ids=()):
        def summarize(runs):
            run_id_batches.append([run.run_id for run in runs])
            return backfill.summarize_weekly_runs(make_plan_df(spark, rows), runs)

        table = PartitionedTable(spark, target, "run_id")
        result_df = backfill.backfill(
            table, make_source_df(spark, REPORT_RUNS, requests), summarize, rerun_ids
        )
        return collect_values(result_df, "run_id", "margin_plan")

    with crash_at_commit("target", after=True):
        run_backfill(PLAN[:1])
    with caplog.at_level(logging.WARNING):
        assert run_backfill(PLAN[:1]) == [(2, 10), (3, 10)]
    assert run_backfill(PLAN[1:2], rerun_ids=[2]) == [(2, 20), (3, 10)]
    requests[2]["as_of"] = date(2025, 2, 1)
    assert run_backfill(PLAN[2:3]) == [(2, 20), (3, 30)]
    assert run_id_batches == [[1, 2], [3], [2], [3]]
    assert "run 4 is skipped" in caplog.text


def test_reloading_one_year_preserves_other_partitions(spark, target):
    def make_multi_year_plan(stock):
        rows = [{"plan_year": year, "stock_text": stock} for year in (2024, 2025, None)]
        return make_plan_df(spark, rows)

    load_typed_plan(make_multi_year_plan("1"), target)
    reloaded_df = load_typed_plan(make_multi_year_plan("2"), target, years=[2025])
    assert collect_values(reloaded_df, "plan_year", "stock") == [
        (2024, 1),
        (2025, 2),
        (None, 1),
    ]
    assert all("/plan_year=" in file for file in reloaded_df.inputFiles())


def test_reimporting_file_replaces_only_its_own_lines(spark, target):
    def load_sheet(file_id, *lines):
        text = "\n".join(["артикул;дата", *lines])
        sheet = {
            "file_id": file_id,
            "uploaded_at": datetime(2025, 10, 20),
            "file_text": text,
        }
        return collect_values(
            import_sheets(make_source_df(spark, PLAN_SHEETS, [sheet]), target),
            "article",
        )

    quarantine = open_line_quarantine(spark, target)
    load_sheet(1, "A;1.1.2025", "B;never", "C;1.1.2025")
    assert load_sheet(2, "D;1.1.2025") == [("A",), ("C",), ("D",)]
    assert collect_values(quarantine.read(), "*") == [(1, 3, "B;never", "bad_key")]
    assert load_sheet(1, "A;1.1.2025", "B;2.1.2025") == [("A",), ("B",), ("D",)]
    assert quarantine.read().isEmpty()


def test_sheets_to_summary_recovers_from_crash_at_each_stage(
    spark, awkward_dir, target
):
    for table, crash_after_commit in [
        ("quarantine", True),
        ("rows", True),
        ("monthly_summary", False),
    ]:
        with crash_at_commit(table, crash_after_commit):
            sheets_to_monthly_summary(spark, awkward_dir, DEFAULT_PERIOD, target)
        assert not Versions(spark, f"{target}/monthly_summary").current()
    summary_df = sheets_to_monthly_summary(spark, awkward_dir, DEFAULT_PERIOD, target)
    assert_same_rows(
        summary_df, run_reference_query("sheets_to_monthly_summary", awkward_dir)
    )
    verdicts = run_reference_query("judged_lines", awkward_dir)["verdict"].to_pylist()
    quarantined_df = open_line_quarantine(spark, f"{target}/plan_with_sheets").read()
    assert quarantined_df.count() == len(verdicts) - verdicts.count("accepted")


def test_export_round_trips_special_characters_and_overwrites_previous_export(
    spark, target
):
    def export_articles(articles):
        rows = [
            plan_row(article, date(2025, 1, 1), margin_plan=-0.0001)
            for article in articles
        ]
        directory_df = make_directory_df(spark, *zip(articles, articles))
        return export_grid(
            build_month_grid(make_plan_df(spark, rows), directory_df, 2025), target
        )

    # Synthetic article codes that cover CSV parsing edge cases.
    articles = [
        " А, б ",
        " ",
        '""',
        'a;"b"',
        "a\\",
        "#a",
        "a\r\nb",
        "a\r",
        "article",
        "\N{BOM}a",
    ]
    first_file = next(Path(export_articles(articles)).glob("*.csv"))
    assert first_file.read_text(encoding="utf-8").startswith(
        "article;measure;subject;m01;"
    )
    grid_df = read_grid(spark, target).where("measure = 'margin_plan'")
    expected = [(article, article, -0.0001, None) for article in sorted(articles)]
    assert collect_values(grid_df, "article", "subject", "m01", "m02") == expected
    assert (
        Path(export_articles(["new"])) == first_file.parent and not first_file.exists()
    )
    assert collect_values(read_grid(spark, target), "article") == [("new",)] * 4
