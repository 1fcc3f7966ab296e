"""Building blocks the jobs share: cleaned exports, transforms, dimensions and facts."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions import confirmed
from seatwise.operators import cleaning, intervals, star, transform
from seatwise.plans import usage
from seatwise.sources import tables


@dataclass
class Star:
    """The six star tables of one load, plus the intermediate frames they come from."""

    dim_date: DataFrame
    dim_user: DataFrame
    dim_company: DataFrame
    dim_checkingstatus: DataFrame
    dim_status: DataFrame
    fact_booking: DataFrame
    keyed: DataFrame
    users_t: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_user": self.dim_user,
            "dim_company": self.dim_company,
            "dim_checkingstatus": self.dim_checkingstatus,
            "dim_status": self.dim_status,
            "fact_booking": self.fact_booking,
        }


def clean_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_booking(tables.read_booking(spark, data_dir))


def clean_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_company(tables.read_company(spark, data_dir))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(tables.read_users(spark, data_dir))


def build_star(booking: DataFrame, company: DataFrame, users: DataFrame, spark: SparkSession,
               start=star.CALENDAR_START, end=star.CALENDAR_END, status_from: str = "user") -> Star:
    """Clean and transform the three exports and define the star schema over them.

    The cleaned bookings are stored once: the fact and both status dimensions read them.
    """
    booking_c = cleaning.clean_booking(booking).checkpoint()
    booking_t = transform.transform_booking(booking_c)
    users_t = transform.transform_users(cleaning.clean_users(users))
    company_t = transform.transform_company(cleaning.clean_company(company))
    status = star.dim_status(booking_c)
    checkin = star.dim_checkingstatus(booking_c)
    keyed = star.attach_keys(booking_t, status, checkin)
    return Star(
        dim_date=star.dim_date(spark, start, end),
        dim_user=star.dim_user(users_t),
        dim_company=star.dim_company(company_t),
        dim_checkingstatus=checkin,
        dim_status=status,
        fact_booking=star.fact_booking(keyed, users_t, status_from=status_from),
        keyed=keyed,
        users_t=users_t,
    )


def star_from_dir(spark: SparkSession, data_dir: str, status_from: str = "user") -> Star:
    return build_star(
        tables.read_booking(spark, data_dir),
        tables.read_company(spark, data_dir),
        tables.read_users(spark, data_dir),
        spark,
        status_from=status_from,
    )


def booking_days(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """Bookings of the fact by user and day: (user_id, company_id, created_date, bookings)."""
    return star.booking_days(tables.read_booking(spark, data_dir), tables.read_users(spark, data_dir), until)


def users_t(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.transform_users(clean_users(spark, data_dir))


def company_t(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.transform_company(clean_company(spark, data_dir))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_user(users_t(spark, data_dir))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_company(company_t(spark, data_dir))


def booking_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.booking_users(clean_booking(spark, data_dir), clean_users(spark, data_dir))


def reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed bookings that occupy a desk for some time, with the user's company."""
    held = intervals.valid_intervals(booking_users(spark, data_dir).where(confirmed("status")))
    return held.select("user_id", "booking_id", "company_id", "booking_start_time", "booking_end_time")
