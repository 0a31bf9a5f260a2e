"""Store the plan with parsed dates and numbers, so downstream consumers don't have to clean it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, last_day, weekofyear

from marginbook.functions.dates import iso_year, parse_date
from marginbook.functions.numbers import null_to_zero, with_monthly_amounts
from marginbook.sinks import PartitionedTable, output_folder
from marginbook.sizing import small_tasks
from marginbook.sources import SALES_PLAN, read_table
from marginbook.sources.schemas import DECIMAL_MEASURES, TEXT_MEASURES


def parse_plan_rows(plan: DataFrame) -> DataFrame:
    """Parse each plan row into calendar keys, decimal measures and a count of unparseable cells."""
    parsed_plan = with_monthly_amounts(plan, TEXT_MEASURES)
    parse_error_flags = [
        "INT(date_text IS NOT NULL AND plan_date IS NULL)",
        *(f"INT({name} IS NULL)" for name in TEXT_MEASURES),
    ]
    return parsed_plan.withColumn("plan_date", parse_date("date_text")).select(
        "article",
        "plan_date",
        "plan_year",
        "plan_month",
        iso_year("plan_date").alias("iso_year"),
        weekofyear("plan_date").alias("iso_week"),
        last_day("plan_date").alias("month_end"),
        *DECIMAL_MEASURES,
        *(null_to_zero(name).alias(name) for name in TEXT_MEASURES),
        expr(" + ".join(parse_error_flags)).alias("unreadable_cells"),
    )


def load_typed_plan(
    plan: DataFrame, root: str, years: Sequence[int | None] | None = None
) -> DataFrame:
    """Write the parsed plan partitioned by ``plan_year``, overwriting only ``years`` if given."""
    table = PartitionedTable(plan.sparkSession, root, "plan_year")
    # Keep tasks small, because each one sorts its entire input by year before writing.
    with small_tasks(plan.sparkSession):
        if years is None:
            table.replace(parse_plan_rows(plan))
        else:
            table.replace_partitions(parse_plan_rows(plan), years)
    return table.read()


def plan_typed_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Sequence[int | None] | None = None,
) -> DataFrame:
    """Store the plan as a typed daily table, partitioned by year, and return that table."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return load_typed_plan(plan, f"{output_folder(spark, target)}/typed_plan", years)
