"""Booking reports over the star schema.

Inputs are the fact, or its bookings counted by user and day (``star.booking_days``), the
calendar and the dimensions. Windows without a partition key appear only over
day- or month-level rows, whose count is bounded by the date span, never by the
number of bookings.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import month_start, week_start
from seatwise.operators.star import AS_OF, number_of_bookings


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def headcount(fact: DataFrame, calendar: DataFrame, as_of=AS_OF, months: int | None = 6,
              days: int | None = None) -> DataFrame:
    """Distinct booking users per calendar day from ``as_of`` less a look-back, in date order.

    The look-back is ``months`` calendar months (``add_months``, clamped to month end)
    or ``days`` days. The calendar's end is the only upper bound; days without
    bookings are absent. Returns (date, unique_users).
    """
    as_of = _d(as_of)
    if days is not None:
        lower = F.date_sub(F.lit(as_of), days)
    else:
        lower = F.add_months(F.lit(as_of), -months)
    # A generated calendar has a statically known row count, so the planner
    # broadcasts it on its own when it is small; no hint is needed.
    cal = calendar.select("date").where(F.col("date") >= lower)
    f = fact.select("user_id", "created_date").where(F.col("created_date") >= lower)
    return (
        f.join(cal, f.created_date == cal.date, "inner")
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("unique_users"))
        .orderBy("date")
    )


def monthly_headcount(fact: DataFrame, as_of=AS_OF, months: int = 6) -> DataFrame:
    """Distinct booking users per calendar month, for the month of ``as_of`` and the
    ``months - 1`` before it, counting dates up to ``as_of``. Returns (month_start, unique_users)."""
    as_of = _d(as_of)
    first = F.add_months(F.trunc(F.lit(as_of), "month"), -(months - 1))
    return (
        fact.where((F.col("created_date") >= first) & (F.col("created_date") <= F.lit(as_of)))
        .groupBy(month_start("created_date").alias("month_start"))
        .agg(F.count_distinct("user_id").alias("unique_users"))
        .orderBy("month_start")
    )


def first_booking(fact: DataFrame) -> DataFrame:
    """(user_id, company_id, first_booking_date): earliest non-null created_date per pair."""
    return fact.groupBy("user_id", "company_id").agg(F.min("created_date").alias("first_booking_date"))


def slow_first_booking(first: DataFrame, dim_user: DataFrame, dim_company: DataFrame, days: int = 30) -> DataFrame:
    """Users whose first booking came strictly more than ``days`` after sign-up, with company names."""
    f = first.alias("f")
    u = dim_user.alias("u")
    c = dim_company.alias("c")
    return (
        f.join(u, F.col("f.user_id") == F.col("u.userID"), "inner")
        .where(F.datediff(F.col("f.first_booking_date"), F.col("u.created")) > days)
        .join(c, F.col("f.company_id") == F.col("c.company_id"), "inner")
        .select(F.col("f.user_id"), F.col("f.company_id"), F.col("c.company_name"))
    )


def count_by_company(slow: DataFrame) -> DataFrame:
    """(company_id, company_name, user_count) over a slow-first-booking result."""
    return slow.groupBy("company_id", "company_name").agg(F.count_distinct("user_id").alias("user_count"))


def rolling_bookings(fact: DataFrame, calendar: DataFrame, start, end, days: int = 7) -> DataFrame:
    """Bookings created in the forward window [d, d + days - 1] for each start day d in [start, end].

    Only start days whose window end is also a calendar date appear. Daily counts
    are left-joined to the calendar and summed over a range frame on the day
    number: no range join and no nested loop. Returns (start_date, end_date,
    booking_count), ordered by start_date.
    """
    start, end = _d(start), _d(end)
    last = end + dt.timedelta(days=days - 1)
    daily = (
        fact.where(F.col("created_date").between(F.lit(start), F.lit(last)))
        .groupBy(F.col("created_date").alias("date"))
        .agg(number_of_bookings(fact).alias("n"))
    )
    cal = calendar.select("date").where(F.col("date").between(F.lit(start), F.lit(last)))
    frame = Window.orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    windows = (
        cal.join(daily, "date", "left")
        .select("date", F.coalesce("n", F.lit(0)).alias("n"))
        .withColumn("booking_count", F.sum("n").over(frame))
        .where(F.col("date").between(F.lit(start), F.lit(end)))
    )
    ends = calendar.select(F.col("date").alias("end_date"))
    return (
        windows.join(ends, F.date_add(windows.date, days - 1) == ends.end_date, "inner")
        .select(F.col("date").alias("start_date"), "end_date", F.col("booking_count").cast("bigint"))
        .orderBy("start_date")
    )


def active_users_by(fact: DataFrame, period: str) -> DataFrame:
    """Distinct users with a booking per month (``period='month'``) or Monday week (``'week'``)."""
    if period == "month":
        key = month_start("created_date").alias("month_start")
    elif period == "week":
        key = week_start("created_date").alias("week_start")
    else:
        raise ValueError("period must be 'month' or 'week'")
    return (
        fact.where(F.col("created_date").isNotNull())
        .groupBy(key)
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def rolling_active_users(fact: DataFrame, calendar: DataFrame, days: int = 28) -> DataFrame:
    """For each calendar date d, distinct users with a booking in [d - days + 1, d].

    Each user's booking days are merged into covered spans [first, last + days - 1]
    (a gaps-and-islands pass over the user's distinct days), each span adds +1 on
    its first day and -1 after its end, and a running sum over the day-level deltas
    gives the count. Work is linear in distinct user-days; no day-by-user blow-up.
    Returns (date, active_users) for every calendar date.
    """
    user_days = fact.where(F.col("created_date").isNotNull()).select("user_id", F.col("created_date").alias("d")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("d")
    prev = F.lag("d").over(by_user)
    starts = user_days.withColumn("new_span", F.when(prev.isNull() | (F.datediff("d", prev) > days), 1).otherwise(0))
    spans = (
        starts.withColumn("span", F.sum("new_span").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "span")
        .agg(F.min("d").alias("first"), F.max("d").alias("last"))
    )
    deltas = spans.select(F.col("first").alias("date"), F.lit(1).alias("delta")).unionByName(
        spans.select(F.date_add("last", days).alias("date"), F.lit(-1).alias("delta"))
    )
    cal = calendar.select("date")
    per_day = deltas.unionByName(cal.select("date", F.lit(0).alias("delta"))).groupBy("date").agg(F.sum("delta").alias("delta"))
    running = per_day.withColumn(
        "active_users", F.sum("delta").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    )
    return cal.join(running, "date", "left").select("date", F.col("active_users").cast("bigint")).orderBy("date")


def dormant_users(fact: DataFrame, dim_user: DataFrame, as_of=AS_OF, days: int = 60) -> DataFrame:
    """dim_user users with no booking in [as_of - days, as_of), with their last booking before as_of."""
    as_of = _d(as_of)
    lo = as_of - dt.timedelta(days=days)
    per_user = (
        fact.where(F.col("created_date") < F.lit(as_of))
        .groupBy("user_id")
        .agg(
            F.max("created_date").alias("last_booking_date"),
            F.count_if(F.col("created_date") >= F.lit(lo)).alias("recent"),
        )
    )
    u = dim_user.alias("u")
    p = per_user.alias("p")
    return (
        u.join(p, F.col("u.userID") == F.col("p.user_id"), "left")
        .where(F.coalesce(F.col("p.recent"), F.lit(0)) == 0)
        .select("u.userID", "u.company_id", "p.last_booking_date")
    )


def cohort_retention(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """(cohort_month, months_since, cohort_size, active_users) of dim_user sign-up cohorts."""
    users = dim_user.where(F.col("created").isNotNull()).select(
        F.col("userID"), month_start("created").alias("cohort_month")
    )
    sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = (F.year("created_date") * 12 + F.month("created_date")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    f = fact.where(F.col("created_date").isNotNull()).select("user_id", "created_date")
    active = (
        f.join(users, f.user_id == users.userID, "inner")
        .select("cohort_month", "user_id", months.cast("int").alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "cohort_month", "inner").select("cohort_month", "months_since", "cohort_size", "active_users")


def _user_first_dates(first: DataFrame) -> DataFrame:
    return first.groupBy("user_id").agg(F.min("first_booking_date").alias("first_date"))


def first_booking_conversion(dim_user: DataFrame, first: DataFrame, days: int = 30) -> DataFrame:
    """Per sign-up month: users, those whose first booking came within ``days`` of sign-up, and the rate."""
    u = dim_user.where(F.col("created").isNotNull()).alias("u")
    fd = _user_first_dates(first).alias("fd")
    conv = F.coalesce(F.col("fd.first_date") <= F.date_add(F.col("u.created"), days), F.lit(False))
    return (
        u.join(fd, F.col("u.userID") == F.col("fd.user_id"), "left")
        .groupBy(month_start(F.col("u.created")).alias("cohort_month"))
        .agg(F.count("*").alias("users"), F.count_if(conv).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("users"))
    )


def time_to_first_booking_quantiles(dim_user: DataFrame, first: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per active company: users, and nearest-rank median and 90th percentile of days to first booking.

    ``percentile_disc`` keeps a value-to-count map per group, so its memory is
    bounded by the distinct day counts, not by the company's users.
    """
    fd = _user_first_dates(first).where(F.col("first_date").isNotNull())
    u = dim_user.where(F.col("created").isNotNull())
    days = u.join(fd, u.userID == fd.user_id, "inner").select(
        u.company_id, F.datediff(fd.first_date, u.created).alias("days")
    )
    companies = dim_company.select("company_id").distinct()
    return (
        days.join(companies, "company_id", "left_semi")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("users"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"),
        )
    )


def first_booking_survival(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """(company_id, days, at_risk, first_bookings, waiting_share): the Kaplan-Meier estimate of users still without a booking.

    A user who hasn't booked counts as waiting until the last day of the fact. There is one row for each
    number of days after which a user of the company first booked.
    """
    last = fact.agg(F.max("created_date")).first()[0]
    first = fact.groupBy("user_id").agg(F.min("created_date").alias("first"))
    users = dim_user.where(F.col("company_id").isNotNull() & (F.col("created") <= F.lit(last).cast("date")))
    users = users.join(first, F.col("userID") == F.col("user_id"), "left")
    waited = F.greatest(F.datediff(F.coalesce("first", F.lit(last).cast("date")), "created"), F.lit(0))
    by_day = users.groupBy("company_id", waited.alias("days")).agg(F.count("*").alias("users"), F.count("first").alias("first_bookings"))
    at_risk = F.sum("users").over(Window.partitionBy("company_id").orderBy(F.desc("days")))
    by_day = by_day.withColumn("at_risk", at_risk).where("first_bookings > 0")
    share = F.product(1 - F.col("first_bookings") / F.col("at_risk")).over(Window.partitionBy("company_id").orderBy("days"))
    return by_day.select("company_id", "days", "at_risk", "first_bookings", share.alias("waiting_share"))
