"""Jobs for cleaning, transforms and the star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import inputs
from seatwise.operators import cleaning, history, star, transform
from seatwise.sources import tables


def clean_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with both keys, one row per (user_id, booking_id)."""
    return inputs.clean_booking(spark, data_dir)


def clean_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with an id, one row per (company_id, company_name)."""
    return inputs.clean_company(spark, data_dir)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an id, one row per rn."""
    return inputs.clean_users(spark, data_dir)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows whose user_id and booking_id are both present, repeats kept."""
    return cleaning.drop_null_keys(tables.read_booking(spark, data_dir), cleaning.BOOKING_KEYS)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user row per rn, a null rn being one key, without dropping null keys first."""
    return cleaning.dedup(tables.read_users(spark, data_dir), cleaning.USER_KEYS, cleaning.USER_ORDER)


def transform_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.transform_booking(inputs.clean_booking(spark, data_dir))


def transform_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.company_t(spark, data_dir)


def transform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.users_t(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting calendar, 2022-10-01 to 2023-05-30 (the data folder is not read)."""
    return star.dim_date(spark)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.dim_user(spark, data_dir)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.dim_company(spark, data_dir)


def dim_checkingstatus(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_checkingstatus(inputs.clean_booking(spark, data_dir))


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_status(inputs.clean_booking(spark, data_dir))


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    booking_c = inputs.clean_booking(spark, data_dir).checkpoint()
    return star.attach_keys(transform.transform_booking(booking_c), star.dim_status(booking_c), star.dim_checkingstatus(booking_c))


def fact_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.star_from_dir(spark, data_dir).fact_booking


def fact_booking_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.star_from_dir(spark, data_dir, status_from="booking").fact_booking


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each user's company, status and demo flag, with the period in which they held."""
    return history.user_history(tables.read_users(spark, data_dir))


def fact_booking_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bookings with their user's company, status and demo flag at the time of booking."""
    return history.bookings_as_of(inputs.clean_booking(spark, data_dir), dim_user_history(spark, data_dir))
