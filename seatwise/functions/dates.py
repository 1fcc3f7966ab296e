"""Time helpers that do not depend on the session time zone.

Booking times are instants. Their calendar dates and clock hours are defined in UTC,
so they are computed from epoch microseconds with integer arithmetic instead of the
session-zone functions (``to_date``, ``date_trunc``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    us = F.unix_micros(_col(ts))
    day = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def hour_start_utc(ts) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def hours_between(start, end) -> Column:
    """``end - start`` in hours as a double (negative when end is earlier)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d) -> Column:
    """Monday of the Monday-to-Sunday week holding a date."""
    return F.date_sub(_col(d), F.weekday(_col(d)))
