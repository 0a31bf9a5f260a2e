"""Parse uploaded spreadsheet exports into plan rows.

Columns and their order vary by file, so a single CSV schema can't be used. Headers are resolved
once per file, then each line is parsed and validated independently with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from marginbook.functions.dates import parse_date
from marginbook.functions.evaluation import evaluate_once
from marginbook.functions.numbers import AMOUNT_TYPE, SPACES
from marginbook.sources.schemas import DECIMAL_MEASURES, SALES_PLAN

ACCEPTED = "accepted"
BAD_SHAPE = "bad_shape"
BAD_KEY = "bad_key"
BAD_NUMBER = "bad_number"
LINE_STATUSES = (ACCEPTED, BAD_SHAPE, BAD_KEY, BAD_NUMBER)

LINE_KEY = ("file_id", "line_no")
# Sort order for deduplication: the last line for each article-day is kept.
UPLOAD_ORDER = ("uploaded_at", "file_id", "line_no")

# Possessive quantifiers avoid backtracking on cells that contain long text.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'
_VALID_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:;{_CELL_PATTERN})*+\z"
_INTEGER_COLUMNS = ["plan_year", "plan_month"]


def files_as_sheets(files: DataFrame) -> DataFrame:
    """Convert UTF-8 files from a batch or streaming ``binaryFile`` source to ``plan_sheets`` rows.

    The file ID is a hash of the path, so a re-upload to the same path replaces the earlier file.
    """
    return files.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def parse_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Parse each non-empty data line into the plan columns and a validation status, ``verdict``.

    The first matching status applies: ``bad_shape`` (malformed quoting, or a cell count that
    differs from the header's), ``bad_key`` (no article or no valid date), ``bad_number``, and
    otherwise ``accepted``. The plan columns are only reliable on accepted lines.
    """
    line_columns = ["file_id", "uploaded_at", "line_no", "line_text"]
    plan_cells = F.expr(
        "transform(positions, position -> nullif(get(cells, position), ''))"
    )
    raw = (
        _explode_data_lines(sheets)
        .withColumn("cells", _split_cells(col("line_text")))
        .withColumn("plan_cells", plan_cells)
        .selectExpr(
            *line_columns,
            "coalesce(array_size(cells) = width, false) AS well_shaped",
            *(
                f"get(plan_cells, {i}) AS {name}"
                for i, name in enumerate(SALES_PLAN.columns)
            ),
        )
    )
    parsed = raw.withColumns(
        {
            "plan_date": parse_date("date_text"),
            "integers": transform(array(_INTEGER_COLUMNS), _parse_integer),
            "decimals": transform(array(DECIMAL_MEASURES), _parse_decimal),
        }
    )
    numeric_exprs = {
        name: f"get(integers, {i})" for i, name in enumerate(_INTEGER_COLUMNS)
    }
    numeric_exprs |= {
        name: f"get(decimals, {i})" for i, name in enumerate(DECIMAL_MEASURES)
    }
    parse_failed = (
        f"{name} IS NOT NULL AND {expr} IS NULL" for name, expr in numeric_exprs.items()
    )
    status = (
        when(~col("well_shaped"), BAD_SHAPE)
        .when(isnull("article") | isnull("plan_date"), BAD_KEY)
        .when(F.expr(" OR ".join(parse_failed)), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    plan_exprs = (
        f"{numeric_exprs.get(name, name)} AS {name}" for name in SALES_PLAN.columns
    )
    validated = parsed.withColumn("verdict", evaluate_once(status))
    return validated.selectExpr(*line_columns, "plan_date", *plan_exprs, "verdict")


def select_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return accepted `parse_sheet_lines` rows with their plan columns, date and upload order."""
    accepted = lines.where(col("verdict") == ACCEPTED)
    return accepted.select(*SALES_PLAN.columns, "plan_date", *UPLOAD_ORDER)


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected `parse_sheet_lines` rows with their raw text and rejection reason."""
    rejected = lines.where(col("verdict") != ACCEPTED)
    return rejected.select(*LINE_KEY, "line_text", col("verdict").alias("reason"))


def _explode_data_lines(sheets: DataFrame) -> DataFrame:
    """Explode files into data lines, with the header's ``width`` and plan column ``positions``.

    Lines are repartitioned so that a single large file is parsed by many tasks.
    """
    lines = split(regexp_replace("file_text", r"\A\ufeff", ""), r"\r?\n")
    headers = lit([field.title for field in SALES_PLAN.fields])
    positions = transform(
        headers, lambda name: array_position("titles", name).cast("int") - 1
    )
    file_columns = ["file_id", "uploaded_at", "width", "positions"]
    return (
        sheets.withColumn("lines", lines)
        .withColumn("titles", _split_cells(get("lines", 0)))
        .withColumns({"width": array_size("titles"), "positions": positions})
        .select(*file_columns, posexplode_outer("lines").alias("index", "line_text"))
        .where("index > 0 AND line_text != ''")
        .selectExpr(*file_columns, "index + 1 AS line_no", "line_text")
        .repartition(*LINE_KEY)
    )


def _split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    raw_cells = regexp_extract_all(concat(line, lit(";")), lit(f"({_CELL_PATTERN});"))
    return when(~line.contains('"'), split(line, ";")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_cells, unquote)
    )


def _parse_integer(cell: Column) -> Column:
    """Parse a year or month cell, or return null if it is empty or invalid."""
    return when(cell.rlike(r"\A[0-9]{1,4}\z"), cell.cast("int"))


def _parse_decimal(cell: Column) -> Column:
    """Parse an amount cell, or return null if it is empty or doesn't fit `AMOUNT_TYPE` exactly."""
    text = translate(cell, "," + SPACES, ".")
    return when(
        text.rlike(r"\A-?[0-9]{1,14}(?:\.[0-9]{1,4})?\z"), text.cast(AMOUNT_TYPE)
    )
