"""Declared schemas of the three exports and of their CSV deliveries."""

from pyspark.sql import types as T

BOOKING = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("booking_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("checkin_status", T.StringType()),
    T.StructField("booking_start_time", T.TimestampType()),
    T.StructField("booking_end_time", T.TimestampType()),
    T.StructField("is_demo", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("company_name", T.StringType()),
])

USERS = T.StructType([
    T.StructField("rn", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("demo_user", T.StringType()),
])

# The three delivered file kinds: declared schema and key columns of each.
FILE_KINDS = {
    "company": COMPANY,
    "users": USERS,
    "booking": BOOKING,
}

KEYS = {
    "company": ["company_id"],
    "users": ["rn"],
    "booking": ["user_id", "booking_id"],
}

# Duplicate-key definitions used when profiling the exports.
PROFILE_KEYS = {
    "booking": ["user_id", "booking_id"],
    "company": ["company_id", "company_name"],
    "users": ["rn"],
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL string of a schema, e.g. for ``from_csv``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
