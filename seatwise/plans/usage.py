"""Usage analytics: no-shows, lead times, rollups, rankings, streaks, estimates and samples.

Several questions read bookings joined to their users ("booking_users"): cleaned
bookings of known users, with the user's company. Rankings use ``row_number`` with a
``<= k`` filter, which Spark plans with a partial ``WindowGroupLimit`` before the
shuffle, so each map task ships at most k rows per group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import confirmed, hours_between, month_start, utc_date, week_start
from seatwise.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from seatwise.operators.star import number_of_bookings


def booking_users(booking_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Cleaned bookings of known users with the user's ``company_id`` (bookings of unknown users left out)."""
    u = users_clean.select(F.col("rn"), F.col("company_id")).alias("u")
    b = booking_clean.alias("b")
    return b.join(u, F.col("b.user_id") == F.col("u.rn"), "inner").select("b.*", F.col("u.company_id").alias("company_id"))


def _labelled(bu: DataFrame, need_start: bool) -> DataFrame:
    cond = confirmed("status") & F.col("checkin_status").isNotNull()
    if need_start:
        cond = cond & F.col("booking_start_time").isNotNull()
    return bu.where(cond).withColumn("is_no_show", (F.col("checkin_status") == "no_show").cast("int"))


def no_show_rate_by_company(bu: DataFrame) -> DataFrame:
    """Per company: confirmed bookings with an outcome, no-shows and their share."""
    return (
        _labelled(bu, need_start=False)
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count("*").alias("bookings"), F.sum("is_no_show").cast("bigint").alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows") / F.col("bookings"))
    )


def no_show_rate_by_weekday(bu: DataFrame) -> DataFrame:
    """No-show rate of confirmed bookings by ISO weekday (Monday = 1) of the UTC start date."""
    return (
        _labelled(bu, need_start=True)
        .groupBy((F.weekday(utc_date("booking_start_time")) + 1).alias("day_of_week"))
        .agg(F.count("*").alias("bookings"), F.sum("is_no_show").cast("bigint").alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows") / F.col("bookings"))
    )


def lead_time_by_company(bu: DataFrame) -> DataFrame:
    """Per company: bookings, mean lead time in hours, and the share booked for the same UTC day."""
    return (
        bu.where(F.col("company_id").isNotNull() & F.col("created_at").isNotNull() & F.col("booking_start_time").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count("*").alias("bookings"),
            F.avg(hours_between("created_at", "booking_start_time")).alias("avg_lead_hours"),
            F.avg((utc_date("created_at") == utc_date("booking_start_time")).cast("double")).alias("same_day_share"),
        )
    )


LEAD_BUCKETS = [(0, 0, "0_same_day"), (1, 2, "1_within_2_days"), (3, 7, "2_within_week"), (8, 14, "3_within_2_weeks")]


def cancellation_by_lead_time(bu: DataFrame) -> DataFrame:
    """Share of bookings withdrawn (status 'cancelled' or 'released', blanks and case ignored)
    by how many UTC calendar days ahead of the reserved day they were made.

    Buckets: same day, 1-2, 3-7, 8-14 and 15 or more days ahead, and 'before_creation'
    when the start lies on an earlier day than the booking. Returns (lead_bucket,
    bookings, withdrawn, withdrawn_rate); a capacity planner reads it to size overbooking.
    """
    days = F.datediff(utc_date("booking_start_time"), utc_date("created_at"))
    bucket = F.when(days < 0, F.lit("before_creation"))
    for lo, hi, name in LEAD_BUCKETS:
        bucket = bucket.when(days.between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit("4_later"))
    withdrawn = F.lower(F.trim("status")).isin("cancelled", "released")
    return (
        bu.where(F.col("created_at").isNotNull() & F.col("booking_start_time").isNotNull())
        .groupBy(bucket.alias("lead_bucket"))
        .agg(F.count("*").alias("bookings"), F.count_if(withdrawn).alias("withdrawn"))
        .withColumn("withdrawn_rate", F.col("withdrawn") / F.col("bookings"))
    )


def lead_time_quantiles(bu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per company: bookings and approximate median and 90th percentile lead time in hours.

    ``percentile_approx`` with ``accuracy`` keeps a bounded sketch per company
    (relative rank error 1 / accuracy), merged map-side.
    """
    lead = hours_between("created_at", "booking_start_time")
    q = F.percentile_approx(lead, [0.5, 0.9], accuracy)
    return (
        bu.where(F.col("company_id").isNotNull() & F.col("created_at").isNotNull() & F.col("booking_start_time").isNotNull())
        .groupBy("company_id")
        .agg(F.count("*").alias("bookings"), q.alias("q"))
        .select("company_id", "bookings", F.col("q")[0].alias("p50_lead_hours"), F.col("q")[1].alias("p90_lead_hours"))
    )


def booking_counts_rollup(fact: DataFrame) -> DataFrame:
    """Counts by (company, month, status) with company-month, company and grand subtotals.

    ``grouping_level`` is the number of rolled-up columns, so data nulls stay
    distinct from subtotal nulls.
    """
    return (
        fact.select("company_id", month_start("created_date").alias("booking_month"), "status")
        .rollup("company_id", "booking_month", "status")
        .agg(F.count("*").alias("booking_count"), F.grouping_id().alias("gid"))
        .select(
            F.bit_count("gid").cast("int").alias("grouping_level"),
            "company_id",
            "booking_month",
            "status",
            "booking_count",
        )
    )


def top_companies(fact: DataFrame, start, end, k: int = 10) -> DataFrame:
    """The ``k`` companies with most bookings created in [start, end]; ties to the smaller id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition keeps k rows).
    """
    counts = (
        fact.where(F.col("created_date").between(F.lit(start), F.lit(end)) & F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(number_of_bookings(fact).alias("booking_count"))
    )
    top = counts.orderBy(F.col("booking_count").desc(), F.col("company_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("booking_count").desc(), F.col("company_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "company_id", "booking_count")


def top_users_per_company(fact: DataFrame, k: int = 3) -> DataFrame:
    """Per company, the ``k`` users with most bookings (ties to the smaller user_id)."""
    counts = fact.where(F.col("company_id").isNotNull()).groupBy("company_id", "user_id").agg(number_of_bookings(fact).alias("booking_count"))
    w = Window.partitionBy("company_id").orderBy(F.col("booking_count").desc(), F.col("user_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("company_id", "rank", "user_id", "booking_count")
    )


def booking_day_streaks(fact: DataFrame, min_days: int = 5) -> DataFrame:
    """Maximal runs of consecutive booking days per user, at least ``min_days`` long.

    Works on distinct (user, day) pairs, so a user's window holds at most one row per
    day of the span however many bookings the user made.
    """
    days = fact.where(F.col("created_date").isNotNull()).select("user_id", F.col("created_date").alias("d")).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    runs = days.withColumn("run", F.date_sub("d", F.row_number().over(w).cast("int")))
    return (
        runs.groupBy("user_id", "run")
        .agg(F.min("d").alias("streak_start"), F.max("d").alias("streak_end"), F.count("*").cast("int").alias("days"))
        .where(F.col("days") >= min_days)
        .select("user_id", "streak_start", "streak_end", "days")
    )


def approx_daily_unique_users(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per created_date with HyperLogLog++ (relative std. error ``rsd``)."""
    return (
        fact.where(F.col("created_date").isNotNull())
        .groupBy(F.col("created_date").alias("date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_unique_users"))
    )


def heavy_booking_users(booking_pairs: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all cleaned bookings, with their booking counts.

    Counts come from one map-side-combined aggregate; the total is a scalar
    subquery. Exact counts meet any error bound an estimate would be held to.
    """
    total = booking_pairs.select(F.count("*")).scalar()
    counts = booking_pairs.groupBy("user_id").agg(F.count("*").alias("approx_bookings"))
    return counts.where(F.col("approx_bookings") >= F.lit(share) * total)


def stratified_sample(bu: DataFrame, fraction: float = 0.01, seed: int = 17, draws: int = 8) -> DataFrame:
    """Random sample of bookings in which every company has close to ``fraction`` of its own.

    Each of ``draws`` independent draws keeps a booking with probability ``fraction``, by a hash
    of (seed, draw, user_id, booking_id), so a recomputed partition draws the same rows. A company
    takes the first draw whose size is within three standard deviations, and one row, of what
    is expected. ``bu`` is read twice.
    """
    def drawn(i: int) -> Column:
        h = F.xxhash64(F.lit(seed), F.lit(i), F.col("user_id"), F.col("booking_id"))
        return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)) < F.lit(fraction)

    expected = F.lit(fraction) * F.col("n")
    fits = [F.when(F.abs(F.col(f"k{i}") - expected) <= 3 * F.sqrt(expected) + 1, F.lit(i)) for i in range(draws)]
    sizes = bu.groupBy("company_id").agg(F.count("*").alias("n"), *[F.count_if(drawn(i)).alias(f"k{i}") for i in range(draws)])
    chosen = sizes.select("company_id", F.coalesce(*fits, F.lit(draws - 1)).alias("draw")).alias("c")
    candidates = bu.withColumn("draw", F.explode(F.array_compact(F.array(*[F.when(drawn(i), F.lit(i)) for i in range(draws)])))).alias("b")
    return candidates.join(
        chosen, F.col("b.company_id").eqNullSafe(F.col("c.company_id")) & (F.col("b.draw") == F.col("c.draw")), "left_semi"
    ).select(
        "user_id", "booking_id", "company_id", "created_at", "status", "checkin_status",
        "booking_start_time", "booking_end_time", "is_demo",
    )


def kiosk_share_by_day(days: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per day, the share of bookings made by shared front-desk accounts.

    ``days`` holds bookings by user and day, ``accounts`` the ``user_id`` of each shared account
    (repeats and nulls do not matter). Returns (date, bookings, kiosk_bookings, kiosk_share).
    """
    shared = accounts.select(F.col("user_id").alias("account")).distinct()
    made = days.where(F.col("created_date").isNotNull()).join(shared, F.col("user_id") == F.col("account"), "left")
    return (
        made.groupBy(F.col("created_date").alias("date"))
        .agg(F.sum("bookings").alias("bookings"), F.sum(F.when(F.col("account").isNotNull(), F.col("bookings")).otherwise(0)).alias("kiosk_bookings"))
        .withColumn("kiosk_share", F.col("kiosk_bookings") / F.col("bookings"))
    )


def desk_utilisation(reservations: DataFrame) -> DataFrame:
    """Occupied desk-hours per company and Monday week (UTC), and their share of the company's busiest week.

    A reservation across Monday 00:00 gives each week its own part.
    """
    held = reservations.where(F.col("company_id").isNotNull())
    start, end = F.unix_micros("booking_start_time"), F.unix_micros("booking_end_time")
    last = utc_date(F.col("booking_end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    weeks = F.sequence(week_start(utc_date("booking_start_time")), week_start(last), F.expr("INTERVAL 7 DAYS"))
    parts = held.select("company_id", start.alias("s"), end.alias("e"), F.explode(weeks).alias("week_start"))
    monday = F.unix_date("week_start").cast("bigint") * MICROS_PER_DAY
    held_micros = F.least(F.col("e"), monday + 7 * MICROS_PER_DAY) - F.greatest(F.col("s"), monday)
    hours = parts.groupBy("company_id", "week_start").agg((F.sum(held_micros) / MICROS_PER_HOUR).alias("desk_hours"))
    return hours.withColumn("peak_share", F.col("desk_hours") / F.max("desk_hours").over(Window.partitionBy("company_id")))
