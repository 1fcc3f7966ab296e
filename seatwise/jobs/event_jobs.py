"""Jobs over the event log of the booking site."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.plans import events
from seatwise.sources.tables import table_path


def event_props_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path and type in the events' JSON properties, with how often each occurs."""
    return events.json_profile(spark.read.parquet(table_path(data_dir, "events")), "props")


def frequent_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of event types that at least one percent of all visits have in common."""
    return events.frequent_paths(events.visits(spark.read.parquet(table_path(data_dir, "events"))))
