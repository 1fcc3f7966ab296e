"""Users through time: versions of their attributes, and the version in force at a booking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.cleaning import USER_ORDER, dedup

ATTRIBUTES = ["company_id", "status", "demo_user"]


def user_history(users: DataFrame) -> DataFrame:
    """One row per version of a user: the attributes, ``valid_from``, ``valid_to`` and ``is_current``.

    A users row holds from its ``created_at`` until the user's next row; rows without an id or time
    are left out. Rows that repeat the attributes before them start no version. ``valid_to`` is null
    for the last version.
    """
    timed = users.where(F.col("rn").isNotNull() & F.col("created_at").isNotNull())
    states = dedup(timed, ["rn", "created_at"], USER_ORDER)
    by_time = Window.partitionBy("rn").orderBy("created_at")
    now = F.struct(*ATTRIBUTES)
    starts = states.withColumn("starts", (F.row_number().over(by_time) == 1) | ~now.eqNullSafe(F.lag(now).over(by_time))).where("starts")
    following = F.lead("created_at").over(by_time)
    return starts.select(
        "rn", *ATTRIBUTES, F.col("created_at").alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current")
    )


def bookings_as_of(booking_clean: DataFrame, history: DataFrame) -> DataFrame:
    """Bookings of users with a history, with company, status and demo flag as they were when booking.

    The time before a user's first version is a version without attributes, so every booking, also
    one without a time, meets exactly one version and none is lost or multiplied.
    """
    v = history.select("rn", *ATTRIBUTES, "valid_from", "valid_to")
    earliest = history.groupBy("rn").agg(F.min("valid_from").alias("valid_to"))
    v = v.unionByName(earliest, allowMissingColumns=True).alias("v")
    b = booking_clean.select("user_id", "booking_id", "created_at").alias("b")
    at, begins, ends = F.col("b.created_at"), F.col("v.valid_from"), F.col("v.valid_to")
    in_force = F.when(at.isNull(), begins.isNull()).otherwise((begins.isNull() | (begins <= at)) & (ends.isNull() | (at < ends)))
    return b.join(v, (F.col("b.user_id") == F.col("v.rn")) & in_force).select(
        "b.*", "v.company_id", F.col("v.status").alias("user_status"), "v.demo_user", begins.alias("version_from")
    )


def status_changes(booking: DataFrame) -> DataFrame:
    """(from_status, to_status, changes, bookings, median_hours): how bookings change status from one version to the next.

    Statuses count in lower case without surrounding blanks, null as one of its own. Versions made at the
    same moment count once, with the smallest status. The median is the smallest time that at least half
    of the changes don't exceed; equal times are counted before they are put in order.
    """
    rows = booking.where("user_id is not null and booking_id is not null and created_at is not null")
    versions = rows.groupBy("user_id", "booking_id", "created_at").agg(F.min(F.lower(F.trim("status"))).alias("to_status"))
    in_order = Window.partitionBy("user_id", "booking_id").orderBy("created_at")
    micros = F.unix_micros("created_at") - F.lag(F.unix_micros("created_at")).over(in_order)
    changes = versions.withColumns({"from_status": F.lag("to_status").over(in_order), "micros": micros})
    changes = changes.where(F.col("micros").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))

    pair = ["from_status", "to_status"]
    by_booking = changes.groupBy(*pair, "user_id", "booking_id").agg(F.count("*").alias("n"))
    totals = by_booking.groupBy(*pair).agg(F.sum("n").alias("changes"), F.count("*").alias("bookings"))
    times = changes.groupBy(*pair, "micros").agg(F.count("*").alias("n"))
    up_to, all_ = F.sum("n").over(Window.partitionBy(*pair).orderBy("micros")), F.sum("n").over(Window.partitionBy(*pair))
    medians = times.withColumn("half", 2 * up_to >= all_).where("half").groupBy(*pair).agg(F.min("micros").alias("median"))
    same = F.col("t.from_status").eqNullSafe(F.col("m.from_status")) & F.col("t.to_status").eqNullSafe(F.col("m.to_status"))
    found = totals.alias("t").join(medians.alias("m"), same)
    return found.select("t.from_status", "t.to_status", "changes", "bookings", (F.col("median") / 3_600_000_000).alias("median_hours"))
