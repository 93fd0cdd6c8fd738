"""Half-month arithmetic on date columns."""

from collections.abc import Iterable
from datetime import date

from peershelf.periods import next_period


def period_start_of(date_expr: str) -> str:
    """Return the first day of the half-month containing `date_expr`."""
    return f"date_sub({date_expr}, day({date_expr}) - if(day({date_expr}) > 15, 16, 1))"


def previous_period_start(period: str) -> str:
    """Return the first day of the half-month before `period`."""
    return period_start_of(f"date_sub({period}, 1)")


def period_end_of(period: str) -> str:
    """Return the last day of the half-month that starts on `period`."""
    return f"if(day({period}) = 1, date_add({period}, 14), last_day({period}))"


def month_of(date_expr: str) -> str:
    """Format the month as a yyyyMM string, matching the promotion calendar."""
    return f"CAST(year({date_expr}) * 100 + month({date_expr}) AS string)"


def between(date_expr: str, start_date: date, end_date: date) -> str:
    """Build a predicate that tests whether `date_expr` is between `start_date` and `end_date`, inclusive."""
    return f"{date_expr} >= DATE '{start_date}' AND {date_expr} <= DATE '{end_date}'"


def in_periods(date_expr: str, periods: Iterable[date] | None) -> str:
    """Build a predicate that tests whether a date or timestamp is in one of `periods` (None matches all).

    Uses range comparisons so that the predicate is pushed down to the file scan.
    """
    if periods is None:
        return "true"
    ranges = [
        f"({date_expr} >= DATE '{period}' AND {date_expr} < DATE '{next_period(period)}')"
        for period in periods
    ]
    return " OR ".join(ranges) or "false"
