"""Users that two periods have in common, estimated from one small stored summary per month.

A summary is a HyperLogLog sketch of a month's booking users. Sketches can be united, so those of any
months answer for any period made of whole months, and the bookings aren't read again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.sources.store import ParquetStore

TABLE = "monthly_users"
#: 2 to this power counters in a sketch: estimates are about 0.4 percent off, one sketch takes 64 KB.
PRECISION = 16


def add_months(days: DataFrame, store: ParquetStore) -> None:
    """Store a summary of each month in ``days`` (user_id, created_date); a month that is stored again counts as it is now."""
    month = F.trunc("created_date", "month").alias("month")
    store.write(TABLE, days.where("created_date is not null").groupBy(month).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users")))


def summaries(store: ParquetStore) -> DataFrame:
    """(month, users): the newest summary of each month."""
    parts = [store.spark.read.parquet(path).withColumn("version", F.lit(k)) for k, path in enumerate(store.versions(TABLE))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("month").agg(F.max_by("users", "version").alias("users"))


def users_in_common(a: Column, b: Column) -> tuple[Column, Column]:
    """(users in either, users in both) of two sketches."""
    either = F.hll_sketch_estimate(F.hll_union(a, b))
    both = F.greatest(F.hll_sketch_estimate(a) + F.hll_sketch_estimate(b) - either, F.lit(0))
    return either.cast("double"), both.cast("double")


def retained_by_month(known: DataFrame) -> DataFrame:
    """(month_a, month_b, users_either, retained_users) for each pair of summarised months."""
    last = known.agg(F.max("month")).first()[0]
    later = F.sequence(F.add_months("month", 1), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    a = known.where(F.col("month") < F.lit(last)).select(F.col("month").alias("month_a"), F.col("users").alias("users_a"), F.explode(later).alias("month_b"))
    pairs = a.join(known.select(F.col("month").alias("month_b"), F.col("users").alias("users_b")), "month_b")
    either, both = users_in_common(F.col("users_a"), F.col("users_b"))
    return pairs.select("month_a", "month_b", either.alias("users_either"), both.alias("retained_users"))
