"""Structured Streaming jobs over the booking export and the delivered CSV lines.

Every query keeps its progress in a checkpoint folder: a restart resumes after the
last committed micro-batch, and stateful operators restore their state store
(RocksDB) to that batch, so nothing is counted twice or lost. A micro-batch that is
replayed after a failure leaves the stored tables as they were:

* cleaned bookings: each batch commits the table with each key's best row (earliest
  created_at, then the tie order of the batch cleaner);
* counts: each batch commits the whole table of counts, one row per day or hour;
* delivered lines: each batch stores the lines it judged in its own folder. A line
  is judged once the header of its file has arrived, and waits until then.

No watermark is set: late rows must still be applied, so state is kept for every
key (bounded by the number of distinct keys, held in RocksDB off-heap).
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schemas
from seatwise.functions import utc_date
from seatwise.operators.cleaning import BOOKING_KEYS, BOOKING_ORDER
from seatwise.sources import csv_lines
from seatwise.sources.store import ParquetStore, write_once
from seatwise.streaming.current import CurrentTables

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and output tables."""

    root: str

    @classmethod
    def for_source(cls, base: str, source: str) -> "StreamPaths":
        return cls(f"{base.rstrip('/')}/{hashlib.sha1(source.encode()).hexdigest()[:16]}")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch(self, name: str, batch_id: int) -> str:
        """The folder of one micro-batch's rows in a table that grows by batches."""
        return f"{self.root}/{name}/batch_id={batch_id}"


def _run(writer, available_now: bool):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as e:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def best_rows(df: DataFrame, keys: list[str], order: list[str], schema: T.StructType) -> DataFrame:
    """One row per key, the first under ``order`` (ascending, nulls last), which names all other columns."""
    parts = [part for c in order for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("best"))
    return best.select(*(F.col(c if c in keys else f"best.{c}").alias(c) for c in schema.fieldNames()))


def best_booking_rows(df: DataFrame) -> DataFrame:
    """One row per (user_id, booking_id): the row with the smallest clean-booking order."""
    return best_rows(df, BOOKING_KEYS, BOOKING_ORDER, schemas.BOOKING)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def store_booking_batch(batch: DataFrame, batch_id: int, tables: CurrentTables) -> None:
    """Bring table ``booking_clean`` up to date with a micro-batch of bookings."""
    known = tables.snapshot(before=batch_id)
    batch = best_booking_rows(batch).persist()
    touched = [row[0] for row in batch.select(tables.bucket(F.col("user_id"))).distinct().collect()]
    before = tables.read("booking_clean", schemas.ddl(schemas.BOOKING), known, touched)
    tables.write("booking_clean", best_booking_rows(before.unionByName(batch)), "user_id", batch_id)
    tables.commit(known | dict.fromkeys(touched, batch_id), batch_id)
    batch.unpersist()


def ingest_clean_bookings(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Stream booking Parquet files into table ``booking_clean``, which is current after each batch."""
    tables = CurrentTables(spark, paths.root)
    rows = file_stream(spark, source, schemas.BOOKING, max_files_per_trigger).dropna(subset=BOOKING_KEYS)
    writer = rows.writeStream.option("checkpointLocation", paths.checkpoint)
    return _run(writer.foreachBatch(lambda batch, batch_id: store_booking_batch(batch, batch_id, tables)), available_now)


def clean_bookings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The bookings cleaned so far, one row per (user_id, booking_id)."""
    return CurrentTables(spark, paths.root).read("booking_clean", schemas.ddl(schemas.BOOKING))


def _running_counts(counts: DataFrame, paths: StreamPaths, name: str, available_now: bool):
    def commit(batch: DataFrame, batch_id: int) -> None:
        ParquetStore(batch.sparkSession, paths.root).write(name, batch)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint).foreachBatch(commit)
    return _run(writer, available_now)


def current_counts(spark: SparkSession, paths: StreamPaths, name: str, schema: T.StructType) -> DataFrame:
    """The counts as of the last micro-batch; no rows before the first."""
    store = ParquetStore(spark, paths.root)
    return store.read(name) if store.has(name) else spark.createDataFrame([], schema)


def daily_headcount_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Distinct booking users per UTC date of created_at, kept current as bookings stream in."""
    pairs = (
        file_stream(spark, source, schemas.BOOKING, max_files_per_trigger)
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select(utc_date("created_at").alias("date"), "user_id")
        .dropDuplicates(["date", "user_id"])
    )
    counts = pairs.groupBy("date").agg(F.count("*").alias("unique_users"))
    return _running_counts(counts, paths, "daily_headcount", available_now)


DAILY_HEADCOUNT_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("unique_users", T.LongType())])


def hourly_counts_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Bookings per UTC clock hour of creation, exact repeats counted once."""
    rows = (
        file_stream(spark, source, schemas.BOOKING, max_files_per_trigger)
        .where(F.col("user_id").isNotNull() & F.col("booking_id").isNotNull() & F.col("created_at").isNotNull())
        .dropDuplicates(schemas.BOOKING.fieldNames())
    )
    counts = rows.groupBy(F.window("created_at", "1 hour").start.alias("window_start")).agg(F.count("*").alias("bookings"))
    return _running_counts(counts, paths, "hourly_bookings", available_now)


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("bookings", T.LongType())])


def store_upload_batch(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Judge a micro-batch of lines, and those that waited for a header in it, and store the results."""
    spark = batch.sparkSession
    batch = batch.select(*LINES_SCHEMA.fieldNames())
    write_once(batch.where("line_no = 1"), paths.batch("headers", batch_id))
    headers = _read_or_empty(spark, paths.table("headers"), LINES_SCHEMA).dropDuplicates(["file_name"])
    waiting = _read_or_empty(spark, paths.batch("waiting", batch_id - 1), LINES_SCHEMA)
    lines = csv_lines.split_lines(batch.where("line_no != 1").unionByName(waiting).unionByName(headers)).persist()
    judged = csv_lines.judge(lines.where("n_header is not null"))
    for kind in schemas.FILE_KINDS:
        write_once(csv_lines.accepted_rows(judged, kind), paths.batch(f"accepted_{kind}", batch_id))
    write_once(csv_lines.quarantine_rows(judged), paths.batch("quarantine", batch_id))
    write_once(lines.where("n_header is null").select(*LINES_SCHEMA.fieldNames()), paths.batch("waiting", batch_id))
    lines.unpersist()


def validate_uploads_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Validate delivered lines as they arrive: accepted lines typed per kind, rejected to quarantine."""
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_upload_batch(batch, batch_id, paths)

    writer = lines.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(store)
    return _run(writer, available_now)


QUARANTINE_SCHEMA = T.StructType(LINES_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def accepted_lines(spark: SparkSession, paths: StreamPaths, kind: str) -> DataFrame:
    schema = T.StructType(LINES_SCHEMA.fields[:2] + schemas.FILE_KINDS[kind].fields)
    return _read_or_empty(spark, paths.table(f"accepted_{kind}"), schema)


def quarantined_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rejected lines with the reason; lines still without their file's header have a wrong field count."""
    rejected = _read_or_empty(spark, paths.table("quarantine"), QUARANTINE_SCHEMA)
    # A line may wait through several batches and then be judged.
    judged = rejected.select("file_name", "line_no")
    for kind in schemas.FILE_KINDS:
        judged = judged.unionByName(accepted_lines(spark, paths, kind).select("file_name", "line_no"))
    waiting = _read_or_empty(spark, paths.table("waiting"), LINES_SCHEMA).dropDuplicates(["file_name", "line_no"])
    waiting = waiting.join(judged, ["file_name", "line_no"], "left_anti")
    return rejected.unionByName(waiting.withColumn("reason", F.lit(csv_lines.REASON_FIELD_COUNT)))


def upload_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """(file_name, accepted, rejected) over the lines that have arrived so far."""
    lines = quarantined_lines(spark, paths).select("file_name", F.lit(False).alias("ok"))
    for kind in schemas.FILE_KINDS:
        lines = lines.unionByName(accepted_lines(spark, paths, kind).select("file_name", F.lit(True).alias("ok")))
    return lines.groupBy("file_name").agg(F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))
