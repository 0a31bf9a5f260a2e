"""Tests for numeric text parsing, date parsing and ratios. The malformed cells are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, reverse

from marginbook import ReportPeriod
from marginbook.functions.dates import (
    iso_year,
    parse_date,
    utc_date,
    utc_hour,
    week_start,
)
from marginbook.functions.numbers import (
    has_digit,
    parse_monthly_amount,
    percent_of,
    parse_weekly_amount,
    with_monthly_amounts,
    with_weekly_amounts,
)
from marginbook.functions.ratios import safe_divide, divide_to_cents
from tests.support import collect_rows

UNPARSEABLE = None
# (cell text, expected monthly parser result, expected weekly parser result)
PARSING_CASES = [
    (None, "0", "0"),
    ("", "0", "0"),
    ("—", "0", "0"),
    ("н/д", "0", "0"),
    ("４２", "0", "0"),
    ("12,5", "12.5", "125"),
    ("85,5 %", "85.5", "855"),
    ("1\N{NO-BREAK SPACE}234,56 ₽", "1234.56", "123456"),
    ("12 шт.", "12", "12"),
    ("12.50 шт.", "12.5", UNPARSEABLE),
    ("12..", "12", UNPARSEABLE),
    (".", "0", UNPARSEABLE),
    (".5", "0.5", "0.5"),
    ("..5", UNPARSEABLE, UNPARSEABLE),
    ("руб. 12.5", UNPARSEABLE, UNPARSEABLE),
    ("1.234,56", UNPARSEABLE, "1.2346"),
    ("-7", "7", "7"),
    ("(3.5)", "3.5", "3.5"),
    ("1e5", "15", "15"),
    ("1;2", "12", "12"),
    ("0.00005", "0.0001", "0.0001"),
    ("99999999999999.99994", "99999999999999.9999", "99999999999999.9999"),
    ("99999999999999.99995", UNPARSEABLE, UNPARSEABLE),
    ("note " * 2000 + "3", "3", "3"),
]


def parse_in_all_modes(spark, texts):
    """Return monthly and weekly amounts from the single-column, then the multi-column parsers."""
    df = spark.createDataFrame([(text,) for text in texts], "cell_text string")
    df = df.withColumn("other_text", reverse("cell_text"))
    df = with_monthly_amounts(df, ["other", "cell"]).withColumnRenamed(
        "cell", "monthly"
    )
    df = with_weekly_amounts(df, ["cell", "other"])
    columns = [
        parse_monthly_amount("cell_text"),
        parse_weekly_amount("cell_text"),
        "monthly",
        "cell",
    ]
    return [tuple(row) for row in df.select(columns).collect()]


def test_parses_monthly_and_weekly_amounts(spark):
    expected = [
        tuple(text and Decimal(text) for text in pair) * 2 for _, *pair in PARSING_CASES
    ]
    assert parse_in_all_modes(spark, [text for text, *_ in PARSING_CASES]) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0159.,; -e₽\n٣", max_size=22), min_size=60, max_size=60))
def test_parsers_match_python_reference(spark, texts):
    def parse_amount(text):
        if text.count(".") > 1 or text == ".":
            return UNPARSEABLE
        value = Decimal(text or 0).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
        )
        return value if value < 10**14 else UNPARSEABLE

    cleaned = [
        "".join(char for char in text if char in "0123456789.,") for text in texts
    ]
    expected = [
        (
            parse_amount(s.replace(",", ".").rstrip(".")),
            parse_amount(s.replace(",", "")),
        )
        for s in cleaned
    ]
    assert parse_in_all_modes(spark, texts) == [pair * 2 for pair in expected]


def test_has_digit_matches_only_ascii_digits(spark):
    cases = {"0": True, "нет, 5": True, "": False, "４２": False, None: False}
    assert list(
        spark.range(1).select([has_digit(lit(text)) for text in cases]).first()
    ) == [*cases.values()]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    valid = {"1.2.2025": date(2025, 2, 1), "29.02.2024": date(2024, 2, 29)}
    invalid = [
        None,
        "",
        "29.02.2025",
        "0.1.2025",
        "1.13.2025",
        "1.1.25",
        "001.1.2025",
        "1.1.0000",
    ]
    invalid += [
        "1.1.2025\n",
        " 1.1.2025",
        "2025-01-01",
        "1/1/2025",
        "١.١.2025",
        "45658",
    ]
    parsed = (
        spark.range(1)
        .select([parse_date(lit(text)) for text in [*valid, *invalid]])
        .first()
    )
    assert list(parsed) == [*valid.values()] + [None] * len(invalid)


def test_iso_weeks_cross_year_boundaries(spark):
    cases = [
        (date(2025, 1, 5), date(2024, 12, 30), 2025),
        (date(2025, 12, 28), date(2025, 12, 22), 2025),
        (date(2025, 12, 29), date(2025, 12, 29), 2026),
        (date(2021, 1, 3), date(2020, 12, 28), 2020),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "day date")
    assert df.select("day", week_start("day"), iso_year("day")).collect() == cases


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamp = expr("TIMESTAMP '2025-10-20 23:59:59.9Z'")
    (row,) = collect_rows(
        spark.range(1).select(utc_date(timestamp), utc_hour(timestamp))
    )
    assert [str(value) for value in row.values()] == [
        "2025-10-20",
        "2025-10-20 23:00:00",
    ]


def test_safe_divide_returns_zero_unless_divisor_is_positive(spark):
    cases = [(6, 3, 2.0), (6, 0, 0.0), (6, -3, 0.0), (6, None, 0.0)]
    cases += [(None, 3, None), (None, 0, 0.0)]
    df = spark.createDataFrame(cases, "n int, d int, wanted double")
    assert all(
        actual == expected
        for actual, expected in df.select(safe_divide("n", "d"), "wanted").collect()
    )


def test_divide_to_cents_avoids_double_rounding(spark):
    cases = {
        ("3.015", "3"): "1.01",
        ("3.01499999", "3"): "1.00",
        ("1" + "0" * 26, "1e13"): "1e13",
    }
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in cases],
        "n decimal(38,8), d decimal(28,4)",
    )
    rounded = [row[0] for row in df.select(divide_to_cents("n", "d")).collect()]
    assert rounded == [Decimal(text) for text in cases.values()]


def test_percent_of_preserves_precision(spark):
    smallest_amount = lit("0.0001").cast("decimal(18,4)")
    assert spark.range(1).select(percent_of(smallest_amount, smallest_amount)).first()[
        0
    ] == Decimal("1e-10")


def test_closed_months_are_derived_from_as_of_date():
    as_of = date(2025, 10, 1)
    assert [ReportPeriod(year, as_of).closed_months for year in (2024, 2025, 2026)] == [
        12,
        9,
        0,
    ]
    assert ReportPeriod(2025).as_of == date.today()
