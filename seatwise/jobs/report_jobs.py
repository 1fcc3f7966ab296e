"""Jobs for the booking reports (reporting day 2023-05-31, calendar 2022-10-01 to 2023-05-30)."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import inputs
from seatwise.operators import star
from seatwise.plans import reports, retention
from seatwise.session import job_dir
from seatwise.sources.store import ParquetStore

ROLLING_START = dt.date(2023, 3, 1)
ROLLING_END = dt.date(2023, 3, 31)


def headcount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct booking users per day over the six calendar months before the reporting day."""
    return reports.headcount(inputs.booking_days(spark, data_dir, star.CALENDAR_END), star.dim_date(spark), months=6)


def headcount_daily_180d(spark: SparkSession, data_dir: str) -> DataFrame:
    """As headcount_daily with a 180-day look-back."""
    return reports.headcount(inputs.booking_days(spark, data_dir, star.CALENDAR_END), star.dim_date(spark), months=None, days=180)


def headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct booking users per month for the six months up to the reporting day."""
    return reports.monthly_headcount(inputs.booking_days(spark, data_dir, star.AS_OF))


def first_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_booking(inputs.booking_days(spark, data_dir))


def slow_first_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of active companies whose first booking came more than 30 days after sign-up."""
    first = reports.first_booking(inputs.booking_days(spark, data_dir))
    return reports.slow_first_booking(first, inputs.dim_user(spark, data_dir), inputs.dim_company(spark, data_dir))


def slow_first_booking_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_company(slow_first_booking(spark, data_dir))


def rolling_7d_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings in each forward seven-day window starting on a day of March 2023."""
    days = inputs.booking_days(spark, data_dir, until=ROLLING_END + dt.timedelta(days=6))
    return reports.rolling_bookings(days, star.dim_date(spark), ROLLING_START, ROLLING_END, 7)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_users_by(inputs.booking_days(spark, data_dir), "month")


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_users_by(inputs.booking_days(spark, data_dir), "week")


def rolling_28d_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_active_users(inputs.booking_days(spark, data_dir), star.dim_date(spark), 28)


def dormant_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dormant_users(inputs.booking_days(spark, data_dir), inputs.dim_user(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(inputs.booking_days(spark, data_dir), inputs.dim_user(spark, data_dir))


def first_booking_conversion_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    first = reports.first_booking(inputs.booking_days(spark, data_dir))
    return reports.first_booking_conversion(inputs.dim_user(spark, data_dir), first)


def time_to_first_booking_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    first = reports.first_booking(inputs.booking_days(spark, data_dir))
    return reports.time_to_first_booking_quantiles(
        inputs.dim_user(spark, data_dir), first, inputs.dim_company(spark, data_dir)
    )


def first_booking_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each company's users who still wait for their first booking some days after sign-up."""
    return reports.first_booking_survival(inputs.booking_days(spark, data_dir), inputs.dim_user(spark, data_dir))


def retained_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that each two months have in common, estimated from the months' stored summaries."""
    store = ParquetStore(spark, f"{job_dir(spark, 'retention')}/{uuid.uuid4().hex}")
    retention.add_months(inputs.booking_days(spark, data_dir), store)
    return retention.retained_by_month(retention.summaries(store))
