"""Calendar arithmetic for the as-of clock and the spend periods.

The run's clock carries a time of day.  Cut-offs are the clock shifted by
whole months (clamped to the month's end, time kept), and a sale date counts
as its midnight.  So a sale dated on a cut-off day falls in the older period
unless the clock reads exactly midnight.  Converting each cut-off to the
first date on or after it lets the period tests compare plain dates.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_months(ts: datetime, months: int) -> datetime:
    """``ts`` moved by whole months, keeping the time and clamping the day."""
    index = ts.month - 1 + months
    year = ts.year + index // 12
    month = index % 12 + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def first_date_on_or_after(ts: datetime) -> date:
    """The earliest date whose midnight is at or after ``ts``."""
    midnight = datetime.combine(ts.date(), datetime.min.time())
    return ts.date() if ts == midnight else ts.date() + timedelta(days=1)


def date_id_of(d: date) -> int:
    """The yyyymmdd integer of a date."""
    return d.year * 10000 + d.month * 100 + d.day


@dataclass(frozen=True)
class Periods:
    """First dates of the spend periods relative to an as-of clock.

    last_3m: [m3, ...), prior_3m: [m6, m3), last_6m: [m6, ...),
    prior_6m: [m12, m6); each bound is the first date on or after the
    cut-off as_of minus 3, 6 or 12 months.
    """

    as_of: datetime
    m3: date
    m6: date
    m12: date

    @classmethod
    def from_as_of(cls, as_of: datetime) -> "Periods":
        return cls(
            as_of=as_of,
            m3=first_date_on_or_after(shift_months(as_of, -3)),
            m6=first_date_on_or_after(shift_months(as_of, -6)),
            m12=first_date_on_or_after(shift_months(as_of, -12)),
        )

    @property
    def as_of_date(self) -> date:
        return self.as_of.date()

    def in_last_3m(self, d: Column) -> Column:
        return d >= F.lit(self.m3)

    def in_prior_3m(self, d: Column) -> Column:
        return (d >= F.lit(self.m6)) & (d < F.lit(self.m3))

    def in_last_6m(self, d: Column) -> Column:
        return d >= F.lit(self.m6)

    def in_prior_6m(self, d: Column) -> Column:
        return (d >= F.lit(self.m12)) & (d < F.lit(self.m6))

    def days_to_as_of(self, d: Column) -> Column:
        """Midnights crossed from ``d`` to the as-of date."""
        return F.datediff(F.lit(self.as_of_date), d)
