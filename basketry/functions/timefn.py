"""Time expressions: local time, closing hours, calendar parts and month ids.

All stored instants are UTC wall-clock values without a zone (TIMESTAMP_NTZ).
Local time is derived per row from the zone's IANA name, so one job covers
zones in every time zone and daylight saving is applied row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts, time_zone="time_zone") -> Column:
    """UTC wall-clock timestamp to the wall clock of ``time_zone``.

    ``time_zone`` is a column (or column name) holding IANA zone names; use
    ``F.lit('Europe/Paris')`` for one fixed zone.
    """
    return F.convert_timezone(F.lit("UTC"), col_(time_zone), col_(ts))


def truncate(ts, unit: str) -> Column:
    """Floor a timestamp to 'second', 'minute', 'hour', 'day' or 'week' (Monday)."""
    return F.date_trunc(unit, col_(ts))


def closing_hour(ts) -> Column:
    """Hour an event closes in: exactly hh:00:00 belongs to the hour before.

    The timestamp is floored to the whole second, one second is taken off and the
    result is truncated to the hour, so midnight maps to 23:00 of the previous day.
    """
    return F.date_trunc("hour", F.date_trunc("second", col_(ts)) - F.expr("INTERVAL 1 SECOND"))


def weekday_monday0(d) -> Column:
    """Weekday with Monday 0 .. Sunday 6."""
    return F.weekday(col_(d))


def week_start(d) -> Column:
    """The Monday on or before a date (never calendar year paired with ISO week)."""
    return F.date_sub(col_(d), F.weekday(col_(d)))


def month_id(d) -> Column:
    """Month as the integer yyyymm."""
    return (F.year(col_(d)) * 100 + F.month(col_(d))).cast("int")


def shift_month(yyyymm, n) -> Column:
    """Add ``n`` months (negative to go back) to a yyyymm integer."""
    first = F.make_date((col_(yyyymm) / 100).cast("int"), (col_(yyyymm) % 100).cast("int"), F.lit(1))
    moved = F.add_months(first, n)
    return month_id(moved)


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, whole days included."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def date_parts(ts, prefix: str = "") -> dict[str, Column]:
    """Year, quarter, month, ISO week, weekday (Monday 0), hour, yyyymm and ISO text."""
    t = col_(ts)
    return {
        f"{prefix}year": F.year(t),
        f"{prefix}quarter": F.quarter(t),
        f"{prefix}month": F.month(t),
        f"{prefix}iso_week": F.weekofyear(t),
        f"{prefix}weekday": F.weekday(t),
        f"{prefix}hour": F.hour(t),
        f"{prefix}month_id": month_id(t),
        f"{prefix}iso_date": F.date_format(t, "yyyy-MM-dd"),
    }


def parse_time(text) -> Column:
    """Wall-clock time from ISO text or from seconds or milliseconds since 1970; else null.

    Only the first 19 characters of ISO text count, so an offset is dropped, never
    applied.  A space may stand for the "T".
    """
    t = F.trim(col_(text))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"), F.substring(t, 1, 19)).try_cast("timestamp_ntz")
    epoch = F.when(t.rlike(r"^\d{9,10}$"), t.cast("long")).when(t.rlike(r"^\d{12,13}$"), F.floor(t.cast("long") / 1000))
    return F.coalesce(iso, F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=epoch))
