"""Transformations of the cleaned exports: timestamps become UTC calendar dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions import utc_date


def transform_booking(booking: DataFrame) -> DataFrame:
    """Replace the three booking timestamps with their UTC dates."""
    return booking.select(
        "user_id",
        "booking_id",
        "status",
        "checkin_status",
        "is_demo",
        utc_date("created_at").alias("created_date"),
        utc_date("booking_start_time").alias("booking_start_date"),
        utc_date("booking_end_time").alias("booking_end_date"),
    )


def transform_company(company: DataFrame) -> DataFrame:
    """Append ``created_date``, the UTC date of ``created_at``."""
    return company.withColumn("created_date", utc_date("created_at"))


def transform_users(users: DataFrame) -> DataFrame:
    """Append ``userID`` (a copy of rn) and ``created`` (UTC sign-up date); drop ``created_at``."""
    return users.select(
        "rn",
        "company_id",
        "status",
        "demo_user",
        F.col("rn").alias("userID"),
        utc_date("created_at").alias("created"),
    )
