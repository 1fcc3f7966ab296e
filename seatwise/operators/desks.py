"""Desk numbers for reservations: each takes the lowest desk that is free when it starts.

Whenever nobody of a company holds a desk, numbering starts again. Its reservations fall into stretches
between such moments, a day each as a rule, and stretches are independent of each other. A task reads its
stretches as a sorted stream and remembers only the desks held at that moment.
"""

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import hour_start_utc

STAYS = "company_id long, user_id long, booking_id long, booking_start_time timestamp, booking_end_time timestamp"


def stretches(reservations: DataFrame) -> DataFrame:
    """``reservations`` with ``stretch``, the hour in which the company's current stretch of held desks began.

    Hours are summed up first, so a company brings one row per hour to the running maximum.
    """
    rows = reservations.withColumn("hour", hour_start_utc("booking_start_time"))
    hours = rows.groupBy("company_id", "hour").agg(F.min("booking_start_time").alias("first"), F.max("booking_end_time").alias("last"))
    in_order = Window.partitionBy("company_id").orderBy("hour")
    held_until = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("begins", F.when(F.coalesce(held_until <= F.col("first"), F.lit(True)), F.col("hour")))
    hours = hours.select("company_id", "hour", F.max("begins").over(in_order).alias("stretch"))
    return rows.join(hours, ["company_id", "hour"]).drop("hour")


def assign_desks(reservations: DataFrame) -> DataFrame:
    """Reservations with ``desk``, numbered from 1 in each company.

    They are served by start, then end, user and booking; a desk is free again at the moment its
    reservation ends. So a company's highest number is the most desks it holds at one moment. All
    columns of ``STAYS`` but the user and booking ids must be non-null, and ends lie after starts.
    """
    columns = ["company_id", "user_id", "booking_id", "booking_start_time", "booking_end_time"]
    rows = stretches(reservations.select(*columns)).repartition("company_id", "stretch")
    rows = rows.sortWithinPartitions("company_id", "stretch", "booking_start_time", "booking_end_time", "user_id", "booking_id")
    rows = rows.select(*columns, "stretch", F.unix_micros("booking_start_time").alias("start"), F.unix_micros("booking_end_time").alias("end"))

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, free, desks = None, [], [], 0
        for batch in batches:
            given = []
            for *stretch, start, end in zip(*(batch.column(name).to_pylist() for name in ("company_id", "stretch", "start", "end"))):
                if stretch != at:
                    at, held, free, desks = stretch, [], [], 0
                while held and held[0][0] <= start:
                    heapq.heappush(free, heapq.heappop(held)[1])
                if not free:
                    desks += 1
                    free.append(desks)
                given.append(heapq.heappop(free))
                heapq.heappush(held, (end, given[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(given, pa.int64())], names=[*columns, "desk"])

    return rows.mapInArrow(serve, f"{STAYS}, desk long")
