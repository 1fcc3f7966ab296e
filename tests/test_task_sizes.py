"""Bookings are dealt over all shuffle partitions and never shuffled by status, so that no task holds very many."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators import checks, cleaning, dealing, profiling, star


def partitions(df) -> int:
    return df.select(F.spark_partition_id().alias("at")).distinct().count()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def bookings(spark):
    """2,000 bookings of 500 users, each delivered twice; the earlier version counts."""
    made = F.timestamp_seconds(F.lit(1_680_000_000) + F.col("id") * 60)
    n = F.col("id") % 2000
    return spark.range(4000).select(
        (n % 500).alias("user_id"), n.alias("booking_id"), made.alias("created_at"), F.lit("confirmed").alias("status"),
        F.lit("checked_in").alias("checkin_status"), made.alias("booking_start_time"), made.alias("booking_end_time"), F.lit("FALSE").alias("is_demo"),
    )


def test_reconcile_counts_rows_where_they_arrive(spark, bookings):
    clean = cleaning.clean_booking(bookings)
    assert partitions(clean) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert clean.agg(F.count("*"), F.max("created_at") == F.timestamp_seconds(F.lit(1_680_000_000 + 1999 * 60))).first()[:] == (2000, True)
    compared = checks.reconcile(bookings, clean.unionByName(clean.limit(3)))
    assert compared.first()[:] == (4000, 2003, 2000, 3, True)
    before_shuffle = plan(checks.reconcile(bookings, bookings)).split("REPARTITION_BY_NUM")[1]
    assert "HashAggregate" not in before_shuffle


def test_booking_days_count_bookings_in_all_partitions(spark, bookings):
    created = cleaning.booking_created(bookings)
    assert partitions(created) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert created.exceptAll(cleaning.clean_booking(bookings).select(*created.columns)).count() == 0


def test_bookings_get_status_ids_without_a_shuffle(spark, bookings):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the sizes of the dimensions were unknown
    try:
        dated = bookings.select("*", *(F.to_date("created_at").alias(c) for c in ("created_date", "booking_start_date", "booking_end_date")))
        status, checkin = star.dim_status(bookings).checkpoint(), star.dim_checkingstatus(bookings).checkpoint()
        keyed = star.attach_keys(dated, status, checkin)
        assert "Exchange hashpartitioning" not in plan(keyed)
        assert keyed.where("status_ID = 1 and checkingstatus_ID = 1").count() == 4000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_profiles_count_values_where_they_arrive(spark, bookings, monkeypatch):
    some = bookings.withColumn("user_id", F.when(F.col("booking_id") >= 100, F.col("user_id")))
    assert partitions(profiling.duplicate_keys(some, cleaning.BOOKING_KEYS)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(dealing, "STRETCH", 300)
    repeated = profiling.duplicate_keys(some, cleaning.BOOKING_KEYS)
    assert "HashAggregate" not in plan(repeated).split("REPARTITION_BY_NUM")[1]
    assert repeated.exceptAll(some.groupBy(*cleaning.BOOKING_KEYS).count()).count() == 0
    assert repeated.agg(F.count("*"), F.sum("count"), F.count_if(F.col("user_id").isNull())).first()[:] == (2000, 4000, 100)
    found = {row.column_name: row[2:] for row in profiling.column_profile(some, "booking").collect()}
    assert (found["user_id"], found["created_at"], found["status"]) == ((4000, 200, 500), (4000, 0, 4000), (4000, 0, 1))
