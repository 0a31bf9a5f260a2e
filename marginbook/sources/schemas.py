"""Source table schemas: column names, types and the corresponding spreadsheet headers."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
ID = LongType()
DECIMAL = DecimalType(18, 4)
DATE = DateType()
TIMESTAMP = TimestampType()


class Field(NamedTuple):
    name: str
    type: DataType
    title: str | None = None


@dataclass(frozen=True)
class SourceTable:
    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# Each title is the exact column header used in the planners' spreadsheets.
SALES_PLAN = SourceTable(
    "sales_plan",
    (
        Field("article", TEXT, "артикул"),
        Field("date_text", TEXT, "дата"),
        Field("plan_year", INTEGER, "год"),
        Field("plan_month", INTEGER, "мес"),
        Field("margin_plan", DECIMAL, "МАРЖА ПЛАН, ₽"),
        Field("margin_forecast", DECIMAL, "МАРЖА ПРОГН, ₽"),
        Field("revenue_plan", DECIMAL, "ВЫКУПЫ ОРГАНИКА ПЛАН, ₽"),
        Field("revenue_fact", DECIMAL, "ВЫКУПЫ ОРГАНИКА ФАКТ, ₽"),
        Field("orders_fact", DECIMAL, "ЗАКАЗЫ ОРГАНИКА ФАКТ, ₽"),
        Field("sales_units", DECIMAL, "ВЫКУПЫ ОРГАНИКА ПРОГН, шт"),
        Field("run_rate_text", TEXT, "RUN RATE"),
        Field("margin_month_fact_text", TEXT, "МАРЖА ЗА МЕСЯЦ ФАКТ, ₽"),
        Field("buyout_text", TEXT, "ВЫКУП ПЛАН %"),
        Field("ads_plan_text", TEXT, "РЕКЛАМА РАСХОДЫ ПЛАН, ₽"),
        Field("ads_fact_text", TEXT, "РЕКЛАМА РАСХОДЫ ФАКТ, ₽"),
        Field("money_in_goods_text", TEXT, "ДЕНЕГ В ТОВАРЕ ПЛАН"),
        Field("stock_text", TEXT, "остаток"),
        Field("stock_ff_text", TEXT, "ОСТАТОК ФФ"),
        Field("stock_wb_transit_text", TEXT, "ОСТАТОК WB + В ПУТИ"),
        Field("unit_cost_text", TEXT, "СЕБЕС ПЛАН"),
        Field("cash_in_plan_text", TEXT, "ПРИХОД НА Р/С ПЛАН"),
    ),
)

PRODUCT_DIRECTORY = SourceTable(
    "product_directory",
    (Field("article", TEXT, "Артикул поставщика"), Field("subject", TEXT, "предмет")),
)

PLAN_CHANGES = SourceTable(
    "plan_changes",
    (
        Field("change_id", ID),
        Field("changed_at", TIMESTAMP),
        Field("logged_at", TIMESTAMP),
        Field("editor_id", ID),
        Field("op", TEXT),
        *SALES_PLAN.fields,
    ),
)

PLAN_SHEETS = SourceTable(
    "plan_sheets",
    (
        Field("file_id", ID),
        Field("file_name", TEXT),
        Field("uploaded_at", TIMESTAMP),
        Field("file_text", TEXT),
    ),
)

DIRECTORY_CHANGES = SourceTable(
    "directory_changes",
    (
        Field("change_id", ID),
        Field("changed_at", TIMESTAMP),
        Field("op", TEXT),
        *PRODUCT_DIRECTORY.fields,
    ),
)

ARTICLE_RENAMES = SourceTable(
    "article_renames",
    (
        Field("rename_id", ID),
        Field("renamed_at", TIMESTAMP),
        Field("old_article", TEXT),
        Field("new_article", TEXT),
    ),
)

REPORT_RUNS = SourceTable(
    "report_runs",
    (Field("run_id", ID), Field("report_year", INTEGER), Field("as_of", DATE)),
)

# The non-key columns of a plan row.
PLAN_VALUE_COLUMNS = [
    name for name in SALES_PLAN.columns if name not in ("article", "date_text")
]

# Measures stored as decimals, and measures stored as free text in ``<measure>_text`` columns.
DECIMAL_MEASURES = [field.name for field in SALES_PLAN.fields if field.type == DECIMAL]
TEXT_MEASURES = [
    name.removesuffix("_text") for name in PLAN_VALUE_COLUMNS if name.endswith("_text")
]
