"""Half-month periods (1st to 15th, 16th to month end), each identified by its start date."""

from calendar import monthrange
from datetime import date, timedelta


def validate_period(period: date) -> date:
    """Return `period`, or raise `ValueError` if it is not a valid period start date."""
    if type(period) is not date or period.day not in (1, 16):
        raise ValueError(
            f"a period is a date on the 1st or 16th of a month, got {period!r}"
        )
    return period


def period_holding(day: date) -> date:
    """Return the start date of the period containing `day`."""
    return day.replace(day=1 if day.day < 16 else 16)


def period_end(period: date) -> date:
    """Return the last day of a period."""
    if validate_period(period).day == 1:
        return period.replace(day=15)
    return period.replace(day=monthrange(period.year, period.month)[1])


def next_period(period: date) -> date:
    """Return the start date of the next period."""
    return period_end(period) + timedelta(days=1)
