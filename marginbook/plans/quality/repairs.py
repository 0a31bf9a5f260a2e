"""Suggest corrections for manually entered numbers that are unparseable or ambiguous.

A cell is *well-formed* if it is a number in a common format with an optional unit. Any other
non-blank cell is parsed with every format that matches it. Candidates are ranked by distance from
the article's well-formed values on neighbouring days and by consistency with its usual decimal
separator. A cell with no plausible number is imputed from the neighbouring values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log1p,
    posexplode_outer,
    regexp_replace,
    regexp_substr,
    split_part,
    struct,
    substring_index,
    translate,
    weekday,
    when,
)

from marginbook.functions.dates import parse_date, week_start
from marginbook.functions.evaluation import evaluate_once
from marginbook.functions.numbers import (
    AMOUNT_TYPE,
    parse_monthly_amount,
    parse_weekly_amount,
)
from marginbook.operators.grains import filter_date_range, filter_has_article
from marginbook.operators.skew import join_skewed
from marginbook.sinks import materialize
from marginbook.sources import SALES_PLAN, read_table
from marginbook.sources.schemas import TEXT_MEASURES

TEXT_COLUMNS = [f"{name}_text" for name in TEXT_MEASURES]
CELL_KEY = ["article", "date_text", "column_name", "cell_text"]
# Only well-formed cells within this many days of a cell count as its neighbours.
NEIGHBOUR_DAYS = 7
# Costs are log-scale distances. A separator that contradicts all neighbours costs as much as being
# off by a factor of 2.7, and a low-confidence parse is accepted within a factor of 1.6.
FORMAT_MISMATCH_PENALTY = 1.0
UNCERTAINTY_PENALTY = 0.5

_ARTICLE_WEEK_KEY = ["article", "week_start"]
_WEEK_KEY = ["article", "column_name", "week_start"]
_UNIT_PATTERN = r"(?:₽|%|(?:руб|шт|проц)\.?)"
_INTEGER_PART_PATTERN = r"(?:[0-9]{1,12}|[0-9]{1,3}(?:\h[0-9]{3}){1,3})"
# The weekly summary can't parse a number with both a decimal point and a dot after its unit.
_WELL_FORMED_PATTERN = rf"\A-?{_INTEGER_PART_PATTERN}(?:(?:,|\.(?!.*\.))[0-9]{{1,2}})?\h?{_UNIT_PATTERN}?\z"
_BLANK_PATTERN = r"\A[\h\v]*+[-–—]?[\h\v]*+\z"
_FIRST_NUMBER_PATTERN = r"-?[0-9]++(?:[.,][0-9]++)*+"
# Full-width and Arabic-Indic digits, which some keyboards produce.
_NON_ASCII_DIGITS = "０１２３４５６７８９٠١٢٣٤٥٦٧٨٩"


def find_malformed_cells(plan: DataFrame) -> DataFrame:
    """Return the text cells that are neither well-formed nor blank, with a row count for each."""
    cells = plan.unpivot(
        ["article", "date_text"], TEXT_COLUMNS, "column_name", "cell_text"
    )
    malformed = cells.where(
        ~col("cell_text").rlike(f"{_WELL_FORMED_PATTERN}|{_BLANK_PATTERN}")
    )
    return malformed.groupBy(CELL_KEY).agg(count("*").alias("row_count"))


def compute_weekly_cell_stats(plan: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Compute weekday means and separator counts of well-formed cells per requested week key."""
    weekday_means = ", ".join(
        f"avg(size) FILTER (WHERE weekday = {day})" for day in range(7)
    )
    return (
        _select_requested_cells(plan, requested_keys)
        .where(col("cell_text").rlike(_WELL_FORMED_PATTERN))
        .withColumn("size", parse_monthly_amount("cell_text").cast("double"))
        .groupBy(_WEEK_KEY)
        .agg(
            expr(f"array({weekday_means}) AS sizes"),
            expr("count_if(contains(cell_text, ',')) AS commas"),
            expr(
                "count_if(instr(cell_text, '.') BETWEEN 1 AND length(cell_text) - 1) AS points"
            ),
        )
    )


def _select_requested_cells(plan: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Select the cells of the requested articles, columns and weeks, each with its ``weekday``.

    Each row's cells are packed into one string before the join to its week's requested columns.
    Unpivoting first would shuffle the keys eleven times. The requested calendar weeks are few
    enough to broadcast, so rows from other weeks are filtered out before the shuffle.
    """
    # A cell containing the delimiter is malformed, and replacing it with '#' keeps it malformed.
    cell_exprs = ", ".join(
        f"replace(coalesce({name}, ''), ';', '#')" for name in TEXT_COLUMNS
    )
    packed_rows = filter_date_range(filter_has_article(plan)).select(
        "article",
        week_start("plan_date").alias("week_start"),
        weekday("plan_date").alias("weekday"),
        expr(f"concat_ws(';', {cell_exprs}) AS cells"),
    )
    requested_weeks = broadcast(requested_keys.select("week_start").distinct())
    filtered_rows = packed_rows.join(requested_weeks, "week_start", "left_semi")
    requested_columns = requested_keys.groupBy(_ARTICLE_WEEK_KEY).agg(
        collect_set("column_name").alias("columns")
    )
    position = array_position(lit(TEXT_COLUMNS), col("column_name")).cast("int")
    return (
        join_skewed(filtered_rows, requested_columns.hint("merge"), _ARTICLE_WEEK_KEY)
        .withColumn("column_name", explode("columns"))
        .withColumn("cell_text", evaluate_once(split_part("cells", lit(";"), position)))
        .select(*_WEEK_KEY, "weekday", "cell_text")
    )


def _with_neighbour_stats(malformed_cells: DataFrame, plan: DataFrame) -> DataFrame:
    """Add statistics of each malformed cell's well-formed neighbours; null where there are none.

    ``expected`` is their mean, weighted towards the nearest days. ``comma_share`` is the fraction
    of their decimal separators that are commas.
    """
    days_away = F.abs(datediff("week_start", "plan_date") + col("weekday"))
    weight = when(
        isnotnull("size") & (days_away <= NEIGHBOUR_DAYS), F.pow(1 + days_away, -3)
    )
    nearby_weeks = array(
        *(date_add(week_start("plan_date"), days) for days in (-7, 0, 7))
    )
    dated_cells = malformed_cells.withColumn("plan_date", parse_date("date_text"))
    cell_weeks = dated_cells.withColumn("week_start", explode(nearby_weeks))
    weekly_stats = compute_weekly_cell_stats(plan, cell_weeks.select(_WEEK_KEY))
    return (
        join_skewed(cell_weeks, weekly_stats.hint("merge"), _WEEK_KEY, "left")
        .select("*", posexplode_outer("sizes").alias("weekday", "size"))
        .groupBy(*CELL_KEY, "row_count")
        .agg(
            (F.sum(weight * col("size")) / F.sum(weight)).alias("expected"),
            expr("try_divide(sum(commas), sum(commas + points)) AS comma_share"),
        )
    )


def _readings() -> dict[str, Column]:
    """Parse ``compact`` or its first ``number`` in each format; null where it doesn't match."""

    def parse_decimal(decimal_sep: str, thousands_sep: str) -> Column:
        grouped_digits = rf"[1-9][0-9]{{0,2}}(?:[{thousands_sep}][0-9]{{3}})++"
        is_match = col("number").rlike(
            rf"\A-?(?:{grouped_digits}|[0-9]++)(?:[{decimal_sep}][0-9]++)?\z"
        )
        return when(
            is_match,
            translate("number", decimal_sep + thousands_sep, ".").try_cast(AMOUNT_TYPE),
        )

    low, high = (
        substring_index("compact", "-", end).try_cast("double") for end in (1, -1)
    )
    is_range = col("compact").rlike(r"\A[0-9]{1,12}-[0-9]{1,12}\z") & (low < high)
    is_scientific = col("compact").rlike(
        r"\A-?[0-9](?:[.,][0-9]+)?[Ee][-+]?[0-9]{1,2}\z"
    )
    is_simple = ~is_range & ~is_scientific
    has_separator = col("number").rlike("[.,]")
    return {
        "exponent": when(
            is_scientific, translate("compact", ",", ".").try_cast(AMOUNT_TYPE)
        ),
        "middle_of_range": when(is_range, (low + high) / 2),
        "whole_number": when(
            is_simple & ~has_separator, col("number").try_cast(AMOUNT_TYPE)
        ),
        "decimal_comma": when(is_simple & has_separator, parse_decimal(",", ".")),
        "decimal_point": when(is_simple & has_separator, parse_decimal(".", ",")),
    }


def _best_repair_candidate() -> Column:
    """Return the lowest-cost parsed or imputed candidate, with its ``value`` and ``basis``."""
    comma_share = coalesce("comma_share", lit(0.5))
    mismatch_rates = {"decimal_comma": 1 - comma_share, "decimal_point": comma_share}
    candidates = []

    def add_candidate(basis: str, value: Column, cost: Column) -> None:
        candidate = struct(
            cost.alias("cost"), lit(basis).alias("basis"), value.alias("value")
        )
        candidates.append(when(value.isNotNull(), candidate))

    for basis, value in _readings().items():
        distance = coalesce(F.abs(log1p(F.abs(value)) - log1p("expected")), lit(0.0))
        add_candidate(
            basis,
            value.cast("double"),
            distance + FORMAT_MISMATCH_PENALTY * mismatch_rates.get(basis, 0),
        )
    # Prefer an ordinary number near the start of the cell to imputation, even if it is an outlier.
    is_credible = col("cell_text").rlike(
        r"\A[^0-9]{0,5}[0-9][0-9.,\h]*+(?![-Ee][-+]?[0-9])"
    )
    add_candidate(
        "neighbours",
        col("expected"),
        when(is_credible, float("inf")).otherwise(UNCERTAINTY_PENALTY),
    )
    return array_min(array(*candidates))


def suggest_repairs(plan: DataFrame) -> DataFrame:
    """Return one row per malformed cell that the reports can't parse or probably misparse.

    ``current_value`` is the monthly summary's parsed value. ``problem`` is 'unreadable' if either
    summary can't parse the cell, 'no_number' for spreadsheet errors and notes, and 'ambiguous'
    otherwise. ``basis`` names the method that produced ``suggested_value``; both are null if
    neither the cell nor its neighbours yield a value.
    """
    ascii_digits = translate("cell_text", _NON_ASCII_DIGITS, "0123456789" * 2)
    normalized_text = regexp_replace(
        ascii_digits, r"(?<=[0-9])\h(?=[0-9]{3}(?![0-9]))", ""
    )
    problem = (
        when(
            isnull("current_value") | isnull(parse_weekly_amount("cell_text")),
            "unreadable",
        )
        .when(isnull("number"), "no_number")
        .otherwise("ambiguous")
    )
    scored = (
        _with_neighbour_stats(materialize(find_malformed_cells(plan)), plan)
        # Ignore digits in spreadsheet error values such as #ДЕЛ/0!.
        .withColumn("compact", when(~col("cell_text").startswith("#"), normalized_text))
        .withColumn("number", regexp_substr("compact", lit(_FIRST_NUMBER_PATTERN)))
        .withColumn("best", evaluate_once(_best_repair_candidate()))
        .withColumn("current_value", parse_monthly_amount("cell_text").cast("double"))
        .withColumn("problem", problem)
    )
    return scored.where(
        "problem != 'ambiguous' OR NOT abs(best.value) <=> current_value"
    ).select(
        *CELL_KEY,
        "row_count",
        "problem",
        "current_value",
        F.round("best.value", 4).alias("suggested_value"),
        "best.basis",
        F.round("expected", 4).alias("neighbour_value"),
    )


def number_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each manually entered number that is unparseable or ambiguous."""
    return suggest_repairs(read_table(spark, data_dir, SALES_PLAN))
