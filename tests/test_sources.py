"""Tests for reading source tables and spreadsheets, using synthetic valid and malformed files."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from marginbook.sources import (
    PLAN_SHEETS,
    PRODUCT_DIRECTORY,
    SALES_PLAN,
    SourceSchemaError,
    conform,
    read_table,
    stream_table,
)
from marginbook.sources.sheets import files_as_sheets, parse_sheet_lines
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_source_df,
    make_plan_df,
    plan_row,
    collect_values,
)

ROW = plan_row("A", date(2025, 6, 1), margin_plan=1, stock_text="2", stock_ff_text="3")


@pytest.mark.parametrize(
    "table", [SALES_PLAN, PRODUCT_DIRECTORY], ids=lambda table: table.name
)
def test_maps_spreadsheet_headers_to_column_names(spark, tmp_path, table):
    rows = make_arrow_table(table, [ROW])
    renamed = rows.rename_columns([field.title for field in table.fields])
    reordered = renamed.select(renamed.column_names[::-1]).append_column("extra", [[1]])
    pq.write_table(reordered, tmp_path / f"{table.name}.parquet")
    assert_same_rows(read_table(spark, str(tmp_path), table), rows)


@pytest.mark.parametrize("reader", [read_table, stream_table])
def test_missing_column_raises_schema_error(spark, tmp_path, reader):
    rows = make_arrow_table(SALES_PLAN, [ROW]).drop_columns("buyout_text")
    pq.write_table(rows, tmp_path / "sales_plan.parquet")
    with pytest.raises(SourceSchemaError, match="buyout_text"):
        reader(spark, str(tmp_path), SALES_PLAN)


def test_incompatible_column_type_raises_schema_error(spark):
    with pytest.raises(SourceSchemaError, match="margin_plan is string"):
        conform(
            make_plan_df(spark, [ROW]).withColumn("margin_plan", lit("1,5")), SALES_PLAN
        )


def test_conform_casts_numeric_and_date_cells(spark):
    typed_values = {
        "stock_text": 12345678.9,
        "date_text": date(2025, 6, 1),
        "plan_month": 5.6,
    }
    plan_df = make_plan_df(spark, [ROW]).withColumns(
        {name: lit(v) for name, v in typed_values.items()}
    )
    assert collect_values(conform(plan_df, SALES_PLAN), *typed_values) == [
        ("12345678.9000", "01.06.2025", 6)
    ]


def parse_sheet_text(spark, text):
    sheet = {"file_id": 1, "uploaded_at": datetime(2025, 10, 20), "file_text": text}
    return parse_sheet_lines(make_source_df(spark, PLAN_SHEETS, [sheet]))


def test_assigns_first_matching_verdict_to_each_line(spark):
    expected_verdicts = {
        "A;1.2.2025;2025;-1 000,5": "accepted",
        'A;1.2.2025;"";': "accepted",
        "A;1.2.2025;2025": "bad_shape",
        ";x;x;x;x": "bad_shape",
        '"A;1.2.2025;2025;1': "bad_shape",
        '"A"x;1.2.2025;2025;1': "bad_shape",
        " ": "bad_shape",
        ";1.2.2025;x;x": "bad_key",
        "A;31.2.2025;2025;1": "bad_key",
        "A;1.2.2025;20250;1": "bad_number",
        "A;1.2.2025;2025; ": "bad_number",
        "A;1.2.2025;2025;1,23456": "bad_number",
        "A;1.2.2025;2025;４２": "bad_number",
    }
    lines_df = parse_sheet_text(
        spark, "\n".join(["артикул;дата;год;МАРЖА ПЛАН, ₽", *expected_verdicts])
    )
    assert dict(collect_values(lines_df, "line_text", "verdict")) == expected_verdicts


def test_maps_cells_by_header_and_preserves_raw_text(spark):
    text = (
        '\N{BOM}"дата";заметка;остаток;артикул;МАРЖА ПЛАН, ₽;остаток\r\n'
        "\r\n"
        '1.2.2025;x; 5 шт. ;"A;""B""";-1\N{NO-BREAK SPACE}000,5;9'
    )
    columns = ("line_no", "article", "stock_text", "margin_plan", "revenue_plan")
    assert collect_values(parse_sheet_text(spark, text), *columns) == [
        (3, 'A;"B"', " 5 шт. ", Decimal("-1000.5"), None)
    ]


def test_parses_long_cell_with_escaped_quotes(spark):
    note = 'a "b"; ' * 20_000
    escaped = note.replace('"', '""')
    lines_df = parse_sheet_text(
        spark, f'артикул;дата;остаток\nA;1.2.2025;"{escaped}"\n'
    )
    assert collect_values(lines_df, "stock_text") == [(note,)]


def test_reads_directory_of_files_as_sheet_uploads(spark, tmp_path):
    (tmp_path / "plan.csv").write_text(
        "артикул;дата\nЯ;1.2.2025\n", encoding="utf-8-sig"
    )
    (tmp_path / "legacy.csv").write_text(
        "артикул;дата\nЯ;1.2.2025\n", encoding="cp1251"
    )
    sheets_df = files_as_sheets(spark.read.format("binaryFile").load(str(tmp_path)))
    assert collect_values(conform(sheets_df, PLAN_SHEETS), "file_name") == [
        ("legacy.csv",),
        ("plan.csv",),
    ]
    lines = collect_values(parse_sheet_lines(sheets_df), "verdict", "article")
    assert lines == [("accepted", "Я"), ("bad_key", None)]
