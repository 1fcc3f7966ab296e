"""Jobs for usage analytics: no-shows, lead times, rankings, rollups, estimates and samples."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions import utc_date
from seatwise.jobs import inputs
from seatwise.operators import cleaning, desks, level_shifts
from seatwise.plans import usage
from seatwise.sources import tables


def no_show_rate_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.no_show_rate_by_company(inputs.booking_users(spark, data_dir))


def no_show_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.no_show_rate_by_weekday(inputs.booking_users(spark, data_dir))


def booking_lead_time_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.lead_time_by_company(inputs.booking_users(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.lead_time_quantiles(inputs.booking_users(spark, data_dir))


def booking_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    made = inputs.booking_users(spark, data_dir).withColumn("created_date", utc_date("created_at"))
    return usage.booking_counts_rollup(made)


def top_companies_by_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with most bookings created in March 2023."""
    return usage.top_companies(inputs.booking_days(spark, data_dir), dt.date(2023, 3, 1), dt.date(2023, 3, 31), 10)


def top_users_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_users_per_company(inputs.booking_days(spark, data_dir), 3)


def booking_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.booking_day_streaks(inputs.booking_days(spark, data_dir), 5)


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.approx_daily_unique_users(inputs.booking_days(spark, data_dir))


def approx_top_booking_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.heavy_booking_users(cleaning.booking_keys(tables.read_booking(spark, data_dir)), 0.01)


def sampled_booking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.stratified_sample(inputs.booking_users(spark, data_dir).checkpoint(), 0.01, seed=17)


def cancellation_rate_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn share of cleaned bookings of known users by days booked ahead."""
    return usage.cancellation_by_lead_time(inputs.booking_users(spark, data_dir))


def kiosk_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's bookings that shared front-desk accounts made."""
    accounts = spark.read.parquet(tables.table_path(data_dir, "front_desk_account"))
    return usage.kiosk_share_by_day(inputs.booking_days(spark, data_dir), accounts)


def desk_utilisation_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied desk-hours per company and week, and their share of the company's busiest week."""
    return usage.desk_utilisation(inputs.reservations(spark, data_dir))


def booking_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a company's bookings moved to a lastingly higher or lower level."""
    return level_shifts.level_shifts(inputs.booking_days(spark, data_dir))


def desk_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A desk number for every confirmed reservation, with as few desks per company as possible."""
    return desks.assign_desks(inputs.reservations(spark, data_dir).where("company_id is not null"))
