"""Streaming jobs: any batching, late rows, and restarts give the batch result."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.jobs.inputs import clean_booking
from seatwise.operators.cleaning import clean_booking as clean_booking_rows
from seatwise.operators.cleaning import clean_users
from seatwise.sources import tables
from seatwise.sources.csv_lines import judge_lines
from seatwise.streaming import facts, ingest
from seatwise.streaming.current import CurrentTables
from tests.compare import assert_same_rows


def _split_into_files(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files, one per slice of ``order_col``; returns their folders."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _move_in(spark, parts, source):
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, os.path.basename(p) + "-" + f))


def test_clean_ingest_across_batches_and_restart(spark, odd_dir, scratch):
    booking = tables.read_booking(spark, odd_dir)
    # Newest rows first, so earlier versions of a key arrive late.
    parts = _split_into_files(spark, booking, os.path.join(scratch, "parts"), 4, F.col("created_at").desc_nulls_first())
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    paths = ingest.StreamPaths(os.path.join(scratch, "stream"))
    _move_in(spark, parts[:2], source)
    ingest.ingest_clean_bookings(spark, source, paths, max_files_per_trigger=1)
    _move_in(spark, parts[2:], source)
    ingest.ingest_clean_bookings(spark, source, paths, max_files_per_trigger=1)
    ingest.ingest_clean_bookings(spark, source, paths)
    got = ingest.clean_bookings(spark, paths)
    assert_same_rows(got, clean_booking(spark, odd_dir).toPandas())


@pytest.mark.parametrize("order", [[("b", 0), ("u", 0), ("b", 1), ("u", 1)], [("u", 1), ("b", 1), ("u", 0), ("b", 0)]])
def test_fact_from_two_streams_in_any_order(spark, odd_dir, scratch, order):
    booking, users = tables.read_booking(spark, odd_dir), tables.read_users(spark, odd_dir)
    parts = {"b": _split_into_files(spark, booking, os.path.join(scratch, "b"), 2, F.col("created_at").desc_nulls_first()),
             "u": _split_into_files(spark, users, os.path.join(scratch, "u"), 2, F.col("created_at").desc_nulls_first())}
    source = {kind: os.path.join(scratch, f"source-{kind}") for kind in parts}
    for folder in source.values():
        os.makedirs(folder)
    paths = facts.StreamPaths(os.path.join(scratch, "stream"))
    arrived = {"b": booking.limit(0), "u": users.limit(0)}
    for kind, part in order:  # each run restarts the stream
        _move_in(spark, [parts[kind][part]], source[kind])
        arrived[kind] = arrived[kind].union(spark.read.parquet(parts[kind][part]))
        facts.stream_fact(spark, source["b"], source["u"], paths)
        expected = facts.join_fact(clean_booking_rows(arrived["b"]), clean_users(arrived["u"]))
        assert_same_rows(facts.current_fact(spark, paths), expected.toPandas())
    assert expected.count() > 100


def test_stopped_batch_is_completed_by_its_replay(spark, odd_dir, scratch, monkeypatch):
    booking, users = tables.read_booking(spark, odd_dir), tables.read_users(spark, odd_dir)
    both = booking.select(F.struct("*").alias("booking"), F.lit(None).cast(schemas.USERS).alias("user")).union(
        users.select(F.lit(None).cast(schemas.BOOKING).alias("booking"), F.struct("*").alias("user"))).where("coalesce(booking.user_id, user.rn) is not null and (user is not null or booking.booking_id is not null)")
    current = CurrentTables(spark, scratch, buckets=4)
    facts.store_fact_batch(both.where("user is not null"), 0, current)
    with monkeypatch.context() as stopped:
        stopped.setattr(CurrentTables, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            facts.store_fact_batch(both.where("booking is not null"), 1, current)
    assert current.read("fact_booking", facts.FACT).count() == 0
    for _ in range(2):
        facts.store_fact_batch(both.where("booking is not null"), 1, current)
        assert_same_rows(current.read("fact_booking", facts.FACT), facts.join_fact(clean_booking_rows(booking), clean_users(users)).toPandas())
    assert len(current.superseded("fact_booking")) <= 1


def test_counts_streams_resume_without_double_counting(spark, odd_dir, scratch):
    booking = tables.read_booking(spark, odd_dir)
    parts = _split_into_files(spark, booking, os.path.join(scratch, "parts"), 3, F.col("booking_id").desc_nulls_first())
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    daily = ingest.StreamPaths(os.path.join(scratch, "daily"))
    hourly = ingest.StreamPaths(os.path.join(scratch, "hourly"))
    for i in range(3):
        _move_in(spark, parts[i:i + 1], source)
        ingest.daily_headcount_stream(spark, source, daily)
        ingest.hourly_counts_stream(spark, source, hourly)
    from seatwise.functions import hour_start_utc, utc_date

    exp_daily = (
        booking.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("date")).agg(F.count_distinct("user_id").alias("unique_users"))
    )
    got_daily = ingest.current_counts(spark, daily, "daily_headcount", ingest.DAILY_HEADCOUNT_SCHEMA)
    assert_same_rows(got_daily, exp_daily.toPandas())
    exp_hourly = (
        booking.where(F.col("user_id").isNotNull() & F.col("booking_id").isNotNull() & F.col("created_at").isNotNull())
        .distinct().groupBy(hour_start_utc("created_at").alias("window_start")).agg(F.count("*").alias("bookings"))
    )
    got_hourly = ingest.current_counts(spark, hourly, "hourly_bookings", ingest.HOURLY_SCHEMA)
    assert sorted(map(tuple, got_hourly.collect())) == sorted(map(tuple, exp_hourly.collect()))


def test_upload_validation_stream_matches_batch_judgement(spark, odd_dir, scratch):
    lines = tables.read_upload_lines(spark, odd_dir)
    parts = _split_into_files(spark, lines, os.path.join(scratch, "parts"), 3, F.col("line_no"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    paths = ingest.StreamPaths(os.path.join(scratch, "stream"))
    for i in range(3):
        _move_in(spark, parts[i:i + 1], source)
        ingest.validate_uploads_stream(spark, source, paths)
    ingest.validate_uploads_stream(spark, source, paths)
    judged = judge_lines(lines)
    exp = judged.groupBy("file_name").agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    assert sorted(map(tuple, ingest.upload_counts(spark, paths).collect())) == sorted(map(tuple, exp.collect()))
    assert ingest.quarantined_lines(spark, paths).count() == judged.where(~F.col("accepted")).count()
    accepted = ingest.accepted_lines(spark, paths, "booking")
    assert accepted.columns == ["file_name", "line_no"] + schemas.BOOKING.fieldNames()


def test_replayed_batch_and_late_header(spark, scratch):
    # Made-up delivery: one file's lines arrive before its header, which has an extra column.
    schema = "file_name string, line_no long, line string"
    first = spark.createDataFrame([("d/company.csv", 2, "7,active,,A,more"), ("d/company.csv", 3, "8,active,,B"), ("e/company.csv", 1, "a,b,c,d"), ("e/company.csv", 2, "9,active,,C")], schema)
    second = spark.createDataFrame([("d/company.csv", 1, "company_id,status,created_at,company_name,note")], schema)
    paths = ingest.StreamPaths(scratch)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        ingest.store_upload_batch(batch, batch_id, paths)
    assert sorted(r.company_id for r in spark.read.parquet(paths.table("accepted_company")).collect()) == [7, 9]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(paths.table("quarantine")).collect()] == [(3, "field_count")]
    assert sorted(map(tuple, ingest.upload_counts(spark, paths).collect())) == [("d/company.csv", 1, 1), ("e/company.csv", 1, 0)]
