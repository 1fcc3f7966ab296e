"""Jobs for profiling, referential checks, CSV deliveries and interval analytics."""

from pyspark.sql import DataFrame, SparkSession

from seatwise import schemas
from seatwise.jobs import inputs
from seatwise.operators import checks, cleaning, history, identity, intervals, names, profiling
from seatwise.session import job_dir
from seatwise.sources import csv_lines, tables
from seatwise.sources.store import ParquetStore


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(tables.read_booking(spark, data_dir))


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_keys(tables.read_booking(spark, data_dir), schemas.PROFILE_KEYS["booking"])


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(tables.read_booking(spark, data_dir), ["status", "checkin_status"])


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = csv_lines.csv_scan_raw(tables.read_upload_lines(spark, data_dir), "booking")
    return profiling.schema_report(raw, schemas.BOOKING)


def profile_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three exports and store it: columns, repeated keys and category values.

    Returns the stored column profile: rows, nulls and distinct values per table and column.
    """
    from seatwise.plans.pipeline import profile_exports

    store = ParquetStore(spark, job_dir(spark, "profile"))
    for name, df in profile_exports(spark, data_dir).items():
        store.write(name, df)
    return store.read("columns")


def orphan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_bookings(inputs.clean_booking(spark, data_dir), inputs.clean_users(spark, data_dir))


def users_unknown_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.users_unknown_company(inputs.clean_users(spark, data_dir), inputs.clean_company(spark, data_dir))


def shared_booking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.shared_booking_ids(cleaning.booking_keys(tables.read_booking(spark, data_dir)))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.company_name_history(inputs.clean_company(spark, data_dir))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_groups(inputs.clean_company(spark, data_dir))


def overlapping_user_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.overlapping_pairs(inputs.reservations(spark, data_dir).checkpoint())


def peak_concurrent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.peak_concurrency(inputs.reservations(spark, data_dir).checkpoint())


def hourly_desk_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.hourly_occupancy(inputs.reservations(spark, data_dir))


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered booking CSV lines as text columns named by the header."""
    return csv_lines.csv_scan_raw(tables.read_upload_lines(spark, data_dir), "booking")


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered booking CSV lines bound to the declared booking schema."""
    return csv_lines.csv_scan_typed(tables.read_upload_lines(spark, data_dir), "booking")


def parse_upload_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every delivered line; accepted lines load typed per kind, rejected ones go to quarantine."""
    from seatwise.plans.pipeline import load_deliveries

    return load_deliveries(spark, tables.read_upload_lines(spark, data_dir), ParquetStore(spark, job_dir(spark, "deliveries")))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the star with a missing or repeated reference, by rule."""
    found = inputs.star_from_dir(spark, data_dir).tables()
    return checks.star_integrity(found | {"fact_booking": found["fact_booking"].checkpoint()})


def misspelled_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of company names that share at least half of their three-letter pieces, for review."""
    return names.misspelled_companies(inputs.clean_company(spark, data_dir))


def booking_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How bookings change status after they are made, and how soon."""
    return history.status_changes(tables.read_booking(spark, data_dir))
