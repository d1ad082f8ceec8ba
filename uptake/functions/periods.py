"""Calendar buckets and reporting windows.

Reporting windows are computed from the as-of date, a scalar argument, so the
bounds reach the scan as literals. No function here reads the clock.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_month_end(c) -> Column:
    """Half-month bucket labelled by its last day: days 1-15 map to the 15th, later days to month end."""
    d = _as_col(c).cast("date")
    return F.when(F.dayofmonth(d) <= 15, F.date_add(F.trunc(d, "MM"), 14)).otherwise(F.last_day(d))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp column, as a date."""
    return F.trunc(_as_col(c).cast("date"), "MM")


def day_of(c) -> Column:
    """A ``yyyy-MM-dd`` text day (or timestamp) read as a date; NULL when it is not a valid date."""
    return F.try_to_date(_as_col(c), "yyyy-MM-dd")


def business_date(utc, zone: str = "America/Los_Angeles", cutoff_hour: int = 22) -> Column:
    """The last finished business day at a time in UTC (without zone): that day in ``zone`` from ``cutoff_hour`` on, else the day before.

    The result doesn't depend on the session's time zone, and holds on days on which clocks change.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _as_col(utc).cast("timestamp_ntz"))
    day = local.cast("date")
    return F.when(F.hour(local) >= cutoff_hour, day).otherwise(F.date_sub(day, 1))


def add_months(d: date, k: int) -> date:
    """Calendar month arithmetic on a Python date, clamping the day like SQL ``add_months``."""
    y, m = divmod(d.month - 1 + k, 12)
    year, month = d.year + y, m + 1
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - timedelta(days=1)).day
    return date(year, month, min(d.day, last))


def as_date(d) -> date:
    if isinstance(d, datetime):
        return d.date()
    if isinstance(d, date):
        return d
    return date.fromisoformat(str(d))


@dataclass(frozen=True)
class ReportingWindow:
    """Rolling bounds around an as-of day ``d``.

    ``month(k)`` is the first day of the month ``k`` months before ``d``; ``cut``
    is that first day when ``day(d) <= 15`` and otherwise the 16th, so the
    unfinished half-month is left out.
    """

    as_of: date

    @classmethod
    def of(cls, d) -> "ReportingWindow":
        return cls(as_date(d))

    def month(self, k: int) -> date:
        return add_months(self.as_of.replace(day=1), -k)

    @property
    def cut(self) -> date:
        first = self.as_of.replace(day=1)
        return first if self.as_of.day <= 15 else first.replace(day=16)

    def shifted_cut(self) -> date:
        """The cut moved back six months (upper bound of the shifted deployment window)."""
        return add_months(self.cut, -6)
