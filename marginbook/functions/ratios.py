"""Safe division and run-rate calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr

from marginbook.functions.dates import days_in_month


def safe_divide(numerator: str, divisor: str, otherwise: float | None = 0.0) -> Column:
    """Return ``numerator / divisor`` if the divisor is positive, else ``otherwise``.

    Both operands are SQL expressions, usually column names. They are evaluated exactly, then cast
    to double for the division. A null numerator with a positive divisor returns null.
    """
    fallback = "NULL" if otherwise is None else otherwise
    return expr(
        f"IF(({divisor}) > 0, DOUBLE({numerator}) / DOUBLE({divisor}), {fallback})"
    )


def divide_to_cents(numerator: str, divisor: str) -> Column:
    """Divide two positive decimals, rounding half up to two decimal places.

    Decimal division rounds to six places first, so a value just below half a cent could round up.
    Integer division of the remainder avoids this double rounding.
    """
    cents_sql = f"(200 * ({numerator} % {divisor}) + {divisor}) DIV (2 * {divisor})"
    return expr(f"({numerator} DIV {divisor}) + ({cents_sql}) * 0.01BD").cast(
        "decimal(18,2)"
    )


def prorate(amount: str, through: Column | str, month_of: Column | str) -> Column:
    """Prorate an amount by ``through``'s day of month over the days in ``month_of``'s month."""
    return col(amount).cast("double") * dayofmonth(through) / days_in_month(month_of)
