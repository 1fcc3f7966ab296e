"""A user with very many bookings is joined in several parts, with the rows of a plain join."""

from pyspark.sql import functions as F

from seatwise.operators import star
from seatwise.streaming.facts import join_fact


def test_busy_user_is_dealt_over_parts(spark):
    bookings = spark.range(1000).select(F.when(F.col("id") < 900, 7).otherwise(F.col("id")).alias("user_id"), F.col("id").alias("booking_id"))
    users = spark.range(950).select(F.col("id").alias("userID"), (F.col("id") % 5).alias("company_id"))
    dealt, repeated = star.spread_users(bookings, users, most=100)
    assert dealt.where("user_id = 7").groupBy("part").count().agg(F.max("count")).first()[0] < 200
    joined = dealt.join(repeated, (F.col("user_id") == F.col("userID")) & (dealt.part == repeated.part)).select("user_id", "booking_id", "company_id")
    plain = bookings.join(users, F.col("user_id") == F.col("userID")).select("user_id", "booking_id", "company_id")
    assert sorted(joined.collect()) == sorted(plain.collect())
    assert joined.count() == 950


def test_user_days_keep_all_shuffle_partitions(spark):
    """Days compress so well that merged partitions would hold too many of them."""
    bookings = spark.range(2000).select((F.col("id") % 500).alias("user_id"), F.col("id").alias("booking_id"), F.timestamp_seconds(F.lit(1_680_000_000) + F.col("id") * 3600).alias("created_at"))
    users = spark.range(500).select(F.col("id").alias("rn"), F.lit(None).cast("timestamp").alias("created_at"), (F.col("id") % 5).alias("company_id"), F.lit("active").alias("status"), F.lit("FALSE").alias("demo_user"))
    days = star.booking_days(bookings, users)
    used = days.select(F.spark_partition_id().alias("at")).groupBy("at").count().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert days.agg(F.sum("bookings")).first()[0] == 2000


def test_streamed_fact_joins_a_busy_user_in_parts(spark):
    at = F.timestamp_seconds(F.lit(1_680_000_000))
    bookings = spark.range(1000).select(F.when(F.col("id") < 900, 7).otherwise(F.col("id")).alias("user_id"), F.col("id").alias("booking_id"), F.lit("confirmed").alias("status"), *(at.alias(c) for c in ("created_at", "booking_start_time", "booking_end_time")))
    users = spark.range(950).select(F.col("id").alias("rn"), (F.col("id") % 5).alias("company_id"))
    got = sorted((r.user_id, r.booking_id, r.company_id) for r in join_fact(bookings, users, most=100).collect())
    assert got == sorted((7 if i < 900 else i, i, (7 if i < 900 else i) % 5) for i in range(950))
