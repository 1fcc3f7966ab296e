"""Column expressions shared by the operators. All are built-in Spark expressions."""

from seatwise.functions.dates import (
    hour_start_utc,
    hours_between,
    month_start,
    utc_date,
    week_start,
)
from seatwise.functions.text import (
    confirmed,
    csv_fields,
    normalize_name,
    read_bigint,
    read_flag,
    read_timestamp,
    valid_bigint,
    valid_timestamp,
)

__all__ = [
    "confirmed",
    "csv_fields",
    "hour_start_utc",
    "hours_between",
    "month_start",
    "normalize_name",
    "read_bigint",
    "read_flag",
    "read_timestamp",
    "utc_date",
    "valid_bigint",
    "valid_timestamp",
    "week_start",
]
