"""Star schema: calendar, user and company dimensions, status lookups and the booking fact.

Join strategy. The status dimensions hold one row per distinct status text, a handful
whatever the number of bookings, and are broadcast. Spark can't tell beforehand that they
are small: without the hint it shuffles all bookings by status, twice, before it finds out.
Bookings join users on a shuffle: both sides grow with the data. A kiosk account
holding a large share of all bookings is a skewed key: the reports count bookings by
user and day first (``booking_days``), and the fact deals the account's bookings over
several parts (``spread_users``).
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions import read_flag, utc_date
from seatwise.operators.cleaning import booking_created, clean_users
from seatwise.operators.dealing import deal_evenly
from seatwise.operators.transform import transform_users

# Calendar span and reporting day of the booking reports.
CALENDAR_START = dt.date(2022, 10, 1)
CALENDAR_END = dt.date(2023, 5, 30)
AS_OF = dt.date(2023, 5, 31)
#: Bookings of one user that a task joins, about.
USER_BOOKINGS = 1_000_000
#: Groups of users by which bookings are counted to find busy ones.
USER_GROUPS = 4096


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: date, year, month, day, quarter (bigint), weekday (Mon..Sun) and
    day_of_week (Monday = 1 .. Sunday = 7).
    """
    start, end = _as_date(start), _as_date(end)
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, numPartitions=max(1, min(days // 4096 + 1, 64))).select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.date_format(d, "E").alias("weekday"),
        (F.weekday(d) + 1).alias("day_of_week"),
    )


def dim_user(users_t: DataFrame) -> DataFrame:
    """Users whose status is exactly 'active' and whose demo flag reads as false."""
    return users_t.where((F.col("status") == "active") & (read_flag("demo_user") == F.lit(False))).select(
        "userID", "company_id", "created"
    )


def dim_company(company_t: DataFrame) -> DataFrame:
    """Companies whose status is exactly 'active'; an id with two names keeps both."""
    return company_t.where(F.col("status") == "active").select("company_id", "company_name", "created_date")


def lookup_dim(df: DataFrame, column: str, name_col: str, id_col: str) -> DataFrame:
    """Number the distinct values of a categorical column 1, 2, 3, ... by code point, null last.

    The numbering window has no partition key. Its input is the distinct values of a
    status-like column (a handful of rows whatever the table size), reduced by a
    map-side-combined aggregate first. Not meant for high-cardinality columns.
    """
    values = df.select(F.col(column).alias(name_col)).distinct()
    w = Window.orderBy(F.col(name_col).asc_nulls_last())
    return values.withColumn(id_col, F.row_number().over(w).cast(T.LongType()))


def dim_status(booking_clean: DataFrame) -> DataFrame:
    return lookup_dim(booking_clean, "status", "status_name", "status_ID")


def dim_checkingstatus(booking_clean: DataFrame) -> DataFrame:
    return lookup_dim(booking_clean, "checkin_status", "checkingstatus_name", "checkingstatus_ID")


def attach_keys(booking_t: DataFrame, status_dim: DataFrame, checkin_dim: DataFrame) -> DataFrame:
    """Add ``status_ID`` and ``checkingstatus_ID`` to transformed bookings, keeping every row.

    Plain equality: a null status or check-in status gets a null id although the
    dimension has a row for null.
    """
    b = booking_t.alias("b")
    s = F.broadcast(status_dim).alias("s")
    c = F.broadcast(checkin_dim).alias("c")
    return (
        b.join(s, F.col("b.status") == F.col("s.status_name"), "left")
        .join(c, F.col("b.checkin_status") == F.col("c.checkingstatus_name"), "left")
        .select(
            "b.user_id",
            "b.booking_id",
            F.col("b.status").alias("status_name"),
            "b.checkin_status",
            "b.is_demo",
            "b.created_date",
            "b.booking_start_date",
            "b.booking_end_date",
            F.col("s.status_ID").alias("status_ID"),
            F.col("c.checkingstatus_ID").alias("checkingstatus_ID"),
        )
    )


def spread_users(bookings: DataFrame, users: DataFrame, most: int = USER_BOOKINGS) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``part``, so that a join on user and part gives what a join on the user gives.

    A user with more than ``most`` bookings has them dealt over several parts, and a row in ``users`` for
    each, so that no task has to take them all. Bookings are counted by group of users, which keeps the
    counts few; the others in a busy user's group are spread as well.
    """
    group = lambda user: F.pmod(F.xxhash64(user), F.lit(USER_GROUPS))
    parts = F.ceil(F.count("*") / most).cast("int").alias("parts")
    busy = F.broadcast(bookings.groupBy(group("user_id").alias("busy")).agg(parts).where("parts > 1"))
    of = F.coalesce("parts", F.lit(1))
    dealt = bookings.join(busy, group("user_id") == F.col("busy"), "left").withColumn("part", F.pmod(F.xxhash64("booking_id"), of).cast("int"))
    repeated = users.join(busy, group("userID") == F.col("busy"), "left").withColumn("part", F.explode(F.sequence(F.lit(0), of - 1)))
    return dealt.drop("busy", "parts"), repeated.drop("busy", "parts")


def fact_booking(keyed: DataFrame, users_t: DataFrame, status_from: str = "user") -> DataFrame:
    """Keyed bookings of known users with the user's company.

    ``status_from="user"`` gives the eight-column fact whose ``status`` is the
    user's; ``status_from="booking"`` keeps the booking's own status and adds its
    ``status_id`` as a ninth column.
    """
    bookings, users = spread_users(keyed, users_t.select("userID", "company_id", "status"))
    k, u = deal_evenly(bookings, "user_id", "part").alias("k"), users.alias("u")
    joined = k.join(u, (F.col("k.user_id") == F.col("u.userID")) & (F.col("k.part") == F.col("u.part")), "inner")
    cols = [
        F.col("k.user_id").alias("user_id"),
        F.col("u.company_id").alias("company_id"),
        F.col("k.booking_id").alias("booking_id"),
        F.col("k.checkingstatus_ID").alias("checkingstatus_id"),
    ]
    if status_from == "user":
        cols.append(F.col("u.status").alias("status"))
    elif status_from == "booking":
        cols.append(F.col("k.status_name").alias("status"))
    else:
        raise ValueError("status_from must be 'user' or 'booking'")
    cols += [F.col("k.created_date"), F.col("k.booking_start_date"), F.col("k.booking_end_date")]
    if status_from == "booking":
        cols.append(F.col("k.status_ID").alias("status_id"))
    return joined.select(*cols)


def booking_days(booking: DataFrame, users: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The fact's bookings counted by user and day: (user_id, company_id, created_date, bookings).

    Bookings are counted before they meet their users, so an account with a large share of
    all bookings brings one row per day to the join. ``until`` leaves out later days. That
    bound can reach the scan, since the earliest row of a booking decides its day; a lower
    bound could not.
    """
    if until is not None:
        after = (until - dt.date(1970, 1, 1)).days + 1
        booking = booking.where(F.col("created_at") < F.timestamp_seconds(F.lit(after * 86_400)))
    days = (
        booking_created(booking)
        .groupBy("user_id", utc_date("created_at").alias("created_date"))
        .agg(F.count("*").alias("bookings"))
    )
    days = deal_evenly(days, "user_id").alias("d")
    u = transform_users(clean_users(users)).select("userID", "company_id").alias("u")
    return days.join(u, F.col("d.user_id") == F.col("u.userID"), "inner").select(
        "d.user_id", "u.company_id", "d.created_date", "d.bookings"
    )


def number_of_bookings(fact: DataFrame) -> Column:
    """Aggregate that counts the bookings of fact rows, or of ``booking_days`` rows."""
    return F.sum("bookings") if "bookings" in fact.columns else F.count("booking_id")
