"""Streaming jobs run to completion over the current files (available-now trigger).

Each job keeps its checkpoint and tables below the shared checkpoint folder, in a
folder named after its source, so rerunning resumes instead of starting over.
"""

from pyspark.sql import DataFrame, SparkSession

from seatwise.session import job_dir
from seatwise.sources.tables import stream_glob
from seatwise.streaming import facts, ingest


def _paths(spark: SparkSession, name: str, source: str) -> ingest.StreamPaths:
    return ingest.StreamPaths.for_source(job_dir(spark, name), source)


def stream_clean_booking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    source = stream_glob(data_dir, "booking")
    paths = _paths(spark, "stream_clean_booking", source)
    ingest.ingest_clean_bookings(spark, source, paths)
    return ingest.clean_bookings(spark, paths)


def stream_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    source = stream_glob(data_dir, "booking")
    paths = _paths(spark, "stream_daily_headcount", source)
    ingest.daily_headcount_stream(spark, source, paths)
    return ingest.current_counts(spark, paths, "daily_headcount", ingest.DAILY_HEADCOUNT_SCHEMA)


def stream_hourly_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source = stream_glob(data_dir, "booking")
    paths = _paths(spark, "stream_hourly_bookings", source)
    ingest.hourly_counts_stream(spark, source, paths)
    return ingest.current_counts(spark, paths, "hourly_bookings", ingest.HOURLY_SCHEMA)


def stream_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    source = stream_glob(data_dir, "upload_lines")
    paths = _paths(spark, "stream_upload_validation", source)
    ingest.validate_uploads_stream(spark, source, paths)
    return ingest.upload_counts(spark, paths)


def stream_fact_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking fact, brought up to date with all booking and user files that have arrived."""
    booking, users = stream_glob(data_dir, "booking"), stream_glob(data_dir, "users")
    paths = _paths(spark, "stream_fact_booking", f"{booking} {users}")
    facts.stream_fact(spark, booking, users, paths)
    return facts.current_fact(spark, paths)
