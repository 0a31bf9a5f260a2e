"""Tests that the CLI forwards its options and exits nonzero when source validation fails."""

from datetime import date

import pytest

from marginbook.cli import build_parser, main
from marginbook.jobs import JOBS
from marginbook.sinks import StoredTable
from tests.support import plan_row, collect_values, write_tables


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marginbook.cli.build_session", lambda name: spark)
    row = plan_row("A", date(2024, 4, 1), margin_plan=30, stock_text="1.2.3")
    return write_tables(tmp_path / "source", sales_plan=[row])


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_forwards_period_target_and_output_options(spark, source, target):
    options = [
        "--as-of",
        "2024-04-11",
        "--target",
        target,
        "--output",
        f"{target}-result",
    ]
    assert main(["monthly_summary", source, *options]) == 0
    assert collect_values(spark.read.parquet(f"{target}-result"), "runrate") == [(10,)]
    assert StoredTable(spark, f"{target}/monthly_summary").exists()


def test_validation_failure_exits_nonzero_and_publishes_nothing(spark, source, target):
    options = ["--year", "2024", "--target", target, "--strict"]
    assert main(["refresh_both_summaries", source, *options]) == 1
    assert not StoredTable(spark, f"{target}/monthly_summary").exists()


def test_titled_flag_publishes_key_columns_with_display_names(spark, source, target):
    options = ["--year", "2024", "--target", target, "--titled"]
    assert main(["refresh_both_summaries", source, *options]) == 0
    assert collect_values(
        spark.table("analytics.monthly_summary"), "артикул", "мес"
    ) == [("A", 4)]
    assert spark.table("analytics.weekly_summary").columns[:3] == [
        "год",
        "нед",
        "артикул",
    ]
