"""The reporting period: a report year and its as-of date."""

import calendar
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Self


@dataclass(frozen=True)
class ReportPeriod:
    """A report year and as-of date. Actuals are available only for days before ``as_of``."""

    year: int
    as_of: date = field(default_factory=date.today)

    @classmethod
    def today(cls) -> Self:
        """Return the period for the current year, as of today."""
        today = date.today()
        return cls(today.year, today)

    def days_ago(self, days: int) -> date:
        return self.as_of - timedelta(days=days)

    @property
    def yesterday(self) -> date:
        return self.days_ago(1)

    @property
    def year_start(self) -> date:
        return date(self.year, 1, 1)

    @property
    def next_year_start(self) -> date:
        return date(self.year + 1, 1, 1)

    @property
    def month_start(self) -> date:
        """First day of the open month."""
        return self.as_of.replace(day=1)

    @property
    def days_in_month(self) -> int:
        """Number of days in the open month."""
        return calendar.monthrange(self.as_of.year, self.as_of.month)[1]

    @property
    def open_month(self) -> int:
        """Open month number relative to the report year: below 1 before it, above 12 after it."""
        return 12 * (self.as_of.year - self.year) + self.as_of.month

    @property
    def closed_months(self) -> int:
        """Number of completed months in the report year."""
        return min(max(self.open_month - 1, 0), 12)


# As of the latest plan snapshot. The default for jobs that don't publish a summary.
DEFAULT_PERIOD = ReportPeriod(2025, date(2025, 10, 16))
