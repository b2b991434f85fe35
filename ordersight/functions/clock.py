"""Minute differences and calendar periods on zoneless timestamps and dates.

Field arithmetic keeps the results independent of the session time zone, so a
daylight-saving change can never shift a zoneless wait.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_gap(start: Column, end: Column) -> Column:
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def clock_minutes_between(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute before subtracting, so 10:00:50 to
    10:10:10 counts 10.
    """
    start, end = _col(start), _col(end)
    return (
        _day_gap(start, end) * 1440
        + (F.hour(end) - F.hour(start)).cast("bigint") * 60
        + (F.minute(end) - F.minute(start)).cast("bigint")
    )


def elapsed_minutes_between(start, end) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``: seconds / 60, rounded down.

    Seconds keep their fraction (microseconds), so 10:00:00.5 to 10:01:00 is 0.
    """
    start, end = _col(start), _col(end)
    whole = (
        _day_gap(start, end) * 86400
        + (F.hour(end) - F.hour(start)).cast("bigint") * 3600
        + (F.minute(end) - F.minute(start)).cast("bigint") * 60
    )
    fraction = F.extract(F.lit("SECOND"), end) - F.extract(F.lit("SECOND"), start)
    seconds = whole.cast("decimal(20,6)") + fraction
    return F.floor(seconds / F.lit(60)).cast("bigint")


def week_friday(d) -> Column:
    """The Friday of the Monday-to-Sunday week holding date ``d``."""
    return F.date_add(F.trunc(_col(d), "week"), 4)


def anchored_period_start(d, anchor: dt.date | str, days: int = 7) -> Column:
    """First day of the ``days``-long period holding ``d``, periods aligned to ``anchor``.

    Periods extend both ways from the anchor, so dates before it fall in earlier periods.
    """
    d = _col(d)
    anchor_lit = F.lit(anchor if isinstance(anchor, dt.date) else dt.date.fromisoformat(anchor))
    return F.date_sub(d, F.pmod(F.datediff(d, anchor_lit), F.lit(days)))
