"""Cleaning: drop rows without keys and keep one row per key.

Which duplicate survives is decided by a total order over the row (earliest
``created_at`` first, nulls last, then the remaining columns ascending with nulls
last; strings compare by code point, exactly as stored). A total order makes the
result deterministic, so recomputing a lost partition reproduces it.

``dedup`` uses ``row_number() = 1`` over a window partitioned by the key. Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so repeated rows of a hot
key are pruned map-side and never pile up in one task. Bookings are dealt by their key
first: it has few repeats, so pruning before the shuffle would sort every row for nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.dealing import deal_evenly

BOOKING_KEYS = ["user_id", "booking_id"]
COMPANY_KEYS = ["company_id", "company_name"]
USER_KEYS = ["rn"]

BOOKING_ORDER = ["created_at", "status", "checkin_status", "booking_start_time", "booking_end_time", "is_demo"]
COMPANY_ORDER = ["created_at", "status"]
USER_ORDER = ["created_at", "company_id", "status", "demo_user"]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row in which any of ``keys`` is null; other rows stay, repeats included."""
    return df.dropna(how="any", subset=list(keys))


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key (nulls form one key) under ``order_by``, ascending, nulls last."""
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dedup_rank", F.row_number().over(w)).where(F.col("_dedup_rank") == 1).drop("_dedup_rank")


def clean_booking(booking: DataFrame) -> DataFrame:
    """Bookings with both keys, one row per (user_id, booking_id)."""
    return dedup(deal_evenly(drop_null_keys(booking, BOOKING_KEYS), *BOOKING_KEYS), BOOKING_KEYS, BOOKING_ORDER)


def clean_company(company: DataFrame) -> DataFrame:
    """Companies with an id, one row per (company_id, company_name); a null name is one group."""
    return dedup(drop_null_keys(company, ["company_id"]), COMPANY_KEYS, COMPANY_ORDER)


def clean_users(users: DataFrame) -> DataFrame:
    """Users with an id, one row per rn."""
    return dedup(drop_null_keys(users, USER_KEYS), USER_KEYS, USER_ORDER)


def booking_keys(booking: DataFrame) -> DataFrame:
    """The distinct (user_id, booking_id) pairs of the cleaned bookings.

    Equal to ``clean_booking(...).select(keys)`` without the ordered window: a
    hash aggregate with map-side combine over the two key columns only.
    """
    return drop_null_keys(booking.select(*BOOKING_KEYS), BOOKING_KEYS).distinct()


def booking_created(booking: DataFrame) -> DataFrame:
    """(user_id, booking_id, created_at) of the cleaned bookings.

    The survivor of ``clean_booking`` has the earliest non-null ``created_at`` of its
    key (null only when all are null), so ``min(created_at)`` per key gives the same
    value while reading three columns and sorting nothing.
    """
    made = drop_null_keys(booking.select(*BOOKING_KEYS, "created_at"), BOOKING_KEYS)
    return deal_evenly(made, *BOOKING_KEYS).groupBy(*BOOKING_KEYS).agg(F.min("created_at").alias("created_at"))
