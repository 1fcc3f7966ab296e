"""Desk reservations as half-open intervals [start, end): overlaps, concurrency, occupancy.

Inputs are bookings with ``booking_start_time`` and ``booking_end_time`` (and the
grouping keys). Only intervals with both ends and ``end > start`` take part.
Running counts are computed with ``sequence.bucketed_prefix_sums`` over clock-hour
buckets, so a user or company with a huge share of the bookings is still spread
over many tasks, and no pair of bookings is ever materialised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import hour_start_utc, utc_date
from seatwise.functions.dates import MICROS_PER_HOUR
from seatwise.operators.sequence import bucketed_prefix_sums


def valid_intervals(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("booking_start_time").isNotNull()
        & F.col("booking_end_time").isNotNull()
        & (F.col("booking_end_time") > F.col("booking_start_time"))
    )


def overlapping_pairs(bookings: DataFrame) -> DataFrame:
    """Per user: unordered overlapping pairs of distinct bookings, and bookings in at least one pair.

    Bookings of a user are ordered by (start, booking_id). Booking i overlaps an
    earlier j exactly when ``e_j > s_i``, so its earlier partners number
    ``#(j before i) - #(j with e_j <= s_i)`` (every j ending by s_i is earlier).
    Both counts are running counts over a merged stream of start and end events
    (an end sorts before a start at the same instant). Booking i also has a later
    partner exactly when the next start in order is before ``e_i``.
    Returns (user_id, overlapping_pairs, bookings_involved).
    """
    iv = valid_intervals(bookings).select(
        "user_id", "booking_id", F.col("booking_start_time").alias("s"), F.col("booking_end_time").alias("e")
    )
    start = F.struct(F.col("s").alias("t"), F.lit(1).alias("kind"), F.col("e"), F.lit(1).alias("is_start"), F.lit(0).alias("is_end"))
    end = F.struct(F.col("e").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("e"),
                   F.lit(0).alias("is_start"), F.lit(1).alias("is_end"))
    events = iv.select("user_id", "booking_id", F.inline(F.array(start, end))).withColumn("hour", hour_start_utc("t"))
    order = [F.col("t"), F.col("kind"), F.col("booking_id")]
    counted = bucketed_prefix_sums(
        events, ["user_id"], "hour", order, ["is_start", "is_end"], next_value="t", next_where=F.col("kind") == 1
    )
    per_booking = counted.where(F.col("kind") == 1).select(
        "user_id",
        (F.col("is_start_before") - F.col("is_end_before")).alias("earlier_partners"),
        F.col("next_t").isNotNull() & (F.col("next_t") < F.col("e")),
    ).toDF("user_id", "earlier_partners", "has_later")
    return (
        per_booking.groupBy("user_id")
        .agg(
            F.sum("earlier_partners").cast("bigint").alias("overlapping_pairs"),
            F.count_if((F.col("earlier_partners") > 0) | F.col("has_later")).cast("bigint").alias("bookings_involved"),
        )
        .where(F.col("overlapping_pairs") > 0)
    )


def peak_concurrency(bookings: DataFrame) -> DataFrame:
    """Per (company_id, day of start): bookings and the most intervals active at one instant.

    Sweep over +1 (start) and -1 (end) events, ends first at equal instants so
    touching intervals do not count as concurrent. Returns (company_id, day,
    bookings, peak).
    """
    iv = valid_intervals(bookings).where(F.col("company_id").isNotNull()).select(
        "company_id", "booking_id", "user_id",
        utc_date("booking_start_time").alias("day"),
        F.col("booking_start_time").alias("s"), F.col("booking_end_time").alias("e"),
    )
    changes = F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("delta")), F.struct(F.col("e").alias("t"), F.lit(-1).alias("delta")))
    events = iv.select("company_id", "day", "user_id", "booking_id", F.inline(changes)).withColumn("hour", hour_start_utc("t"))
    order = [F.col("t"), F.col("delta"), F.col("user_id"), F.col("booking_id")]
    running = bucketed_prefix_sums(events, ["company_id", "day"], "hour", order, ["delta"])
    return running.groupBy("company_id", "day").agg(
        F.count_if(F.col("delta") == 1).alias("bookings"),
        F.max(F.col("delta_before") + F.col("delta")).cast("bigint").alias("peak"),
    )


#: Hours that one row expands to at most.
BLOCK_HOURS = 4096


def hourly_occupancy(bookings: DataFrame) -> DataFrame:
    """Per company and UTC clock hour: intervals that intersect the hour with positive length.

    An interval adds one in its first hour and takes it away after its last. Running sums over a
    company's distinct hours give spans of equal occupancy, which are expanded to hours at the end,
    so the work does not grow with the length of single reservations.
    """
    iv = valid_intervals(bookings).where(F.col("company_id").isNotNull())
    first = hour_start_utc("booking_start_time")
    after = hour_start_utc(F.col("booking_end_time") - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 HOUR")
    ends = F.array(F.struct(F.unix_micros(first).alias("t"), F.lit(1).alias("delta")), F.struct(F.unix_micros(after).alias("t"), F.lit(-1).alias("delta")))
    changes = iv.select("company_id", F.inline(ends)).groupBy("company_id", "t").agg(F.sum("delta").alias("delta"))
    by_hour = Window.partitionBy("company_id").orderBy("t")
    spans = changes.select(
        "company_id", "t", F.sum("delta").over(by_hour).alias("occupied"),
        ((F.lead("t").over(by_hour) - F.col("t")) / MICROS_PER_HOUR).cast("bigint").alias("hours"),
    ).where("occupied > 0")
    blocks = spans.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("hours") - 1, F.lit(BLOCK_HOURS).cast("bigint"))).alias("block"))
    last = F.least(F.col("block") + BLOCK_HOURS, F.col("hours")) - 1
    return blocks.select("company_id", "t", "occupied", F.explode(F.sequence("block", last)).alias("hour")).select(
        "company_id", F.timestamp_micros(F.col("t") + F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "occupied"
    )
