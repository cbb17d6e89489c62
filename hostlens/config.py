"""Run parameters shared by every job.

Dates are plain strings so that they can come from a command line or a
scheduler unchanged; the helpers turn them into Spark literals of the right
zone-less type.  ``as_of`` stands for "now": production runs pass the run
time, and every statement of a run uses the same value, so one run never
straddles a month or week boundary.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Params:
    """Knobs of the three reporting jobs.

    domain     market whose shows the host shortlist and the generation
               reports cover.
    month      report month of the host shortlist, ``yyyy-MM``.
    since      first week (a Sunday, ``yyyy-MM-dd``) kept by the weekly reports.
    months     number of complete calendar months before ``as_of`` kept by
               the monthly fact.
    as_of      run time, ``yyyy-MM-dd HH:mm:ss``; closes open segment
               intervals and anchors the trailing months.
    repeat_threshold / loyal_threshold
               a host is shortlisted when strictly more viewers than this went
               beyond their 5th (repeat) or 20th (loyal) visit.
    engaged_minutes
               minutes watched that count as engagement on their own.
    """

    domain: str = "us"
    month: str = "2025-02"
    since: str = "2024-09-01"
    months: int = 8
    as_of: str = "2025-04-01 00:00:00"
    repeat_threshold: int = 500
    loyal_threshold: int = 100
    engaged_minutes: float = 1.0

    # ---- derived values, computed on the Python side once per run ----

    @property
    def month_start(self) -> dt.date:
        return dt.date.fromisoformat(self.month + "-01")

    @property
    def month_end(self) -> dt.date:
        """First day of the month after the report month."""
        return _add_months(self.month_start, 1)

    @property
    def as_of_datetime(self) -> dt.datetime:
        return dt.datetime.fromisoformat(self.as_of)

    @property
    def window_end(self) -> dt.date:
        """First day of the month of ``as_of``: the trailing window stops here."""
        d = self.as_of_datetime.date()
        return d.replace(day=1)

    @property
    def window_start(self) -> dt.date:
        return _add_months(self.window_end, -self.months)

    def with_(self, **changes) -> "Params":
        return dataclasses.replace(self, **changes)


DEFAULTS = Params()


def _add_months(d: dt.date, n: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) + n
    return dt.date(total // 12, total % 12 + 1, 1)


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Python ``datetime`` values become zoned timestamps in PySpark, which would
    shift with the session time zone, so literals always go through a string.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")
