"""Plan-versus-actual sales reporting for marketplace sellers, on Apache Spark."""

from marginbook.period import DEFAULT_PERIOD, ReportPeriod

__all__ = ["DEFAULT_PERIOD", "ReportPeriod"]
