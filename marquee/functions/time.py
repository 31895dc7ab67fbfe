"""Time arithmetic on UTC instants, independent of the session time zone.

Timestamps are instants; calendar fields (day, month, weekday) are taken in UTC by going through
epoch microseconds, so the answer never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts) -> Column:
    return F.trunc(utc_date(ts), "MM")


def utc_month_label(ts) -> Column:
    """``YYYY-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_weekday_index(ts) -> Column:
    """0 for Monday through 6 for Sunday, in UTC."""
    return F.weekday(utc_date(ts))


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between_truncated(start, end) -> Column:
    """Signed whole seconds between two instants after truncating each to its second."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` rounded down (towards minus infinity)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def exact_micro_sum(micros) -> Column:
    """Sum of microsecond counts without long overflow (decimal with 38 digits)."""
    return F.sum(_col(micros).cast("decimal(20,0)"))


def hours_rounded_2(total_micros) -> Column:
    """Hours from a microsecond total, rounded to 2 places with halves away from zero.

    Rounded in integer hundredths of an hour, so no float error can move a half either way.
    """
    m = _col(total_micros).cast("decimal(38,0)")
    unit = MICROS_PER_HOUR // 100
    raised = F.abs(m) + F.lit(unit // 2)
    hundredths = (raised - raised % F.lit(unit)) / F.lit(unit)  # exact: decimal division would round otherwise
    return (F.signum(m) * hundredths).cast("double") / F.lit(100.0)


def whole_years(birth_date, as_of_date) -> Column:
    """Completed years from ``birth_date`` to ``as_of_date`` (born 2000-02-29 is 24 on 2025-02-28)."""
    return F.timestamp_diff("YEAR", _col(birth_date), _col(as_of_date)).cast("int")


def instant(value) -> Column:
    """A literal instant from ISO text (``2025-01-01T00:00:00Z``) or a datetime; naive means UTC."""
    if isinstance(value, str):
        value = datetime.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        value = datetime.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=datetime.timezone.utc)
    return F.lit(value).cast("timestamp")


def day(value) -> Column:
    """A literal date from ISO text or a date."""
    if isinstance(value, str):
        value = datetime.date.fromisoformat(value[:10])
    return F.lit(value).cast("date")
