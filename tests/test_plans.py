"""Plan shape: no nested-loop joins, no row-at-a-time Python, pushed filters, pruned scans,
map-side pruning for ranked deduplication, and results independent of the session time zone."""

import pytest

from seatwise import schemas
from seatwise.jobs import quality_jobs, report_jobs, star_jobs, usage_jobs
from seatwise.operators import intervals, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [report_jobs.rolling_7d_bookings, report_jobs.headcount_daily, report_jobs.slow_first_booking,
                                 report_jobs.rolling_28d_active_users, quality_jobs.overlapping_user_bookings,
                                 quality_jobs.peak_concurrent_bookings, usage_jobs.booking_counts_rollup])
def test_no_nested_loop_or_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(report_jobs.headcount_daily(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "booking" in line]
    assert scans and all("status" not in s.split("ReadSchema")[1] for s in scans)


def test_upper_date_bound_reaches_the_scan(spark, small_dir):
    for job in (report_jobs.rolling_7d_bookings, report_jobs.headcount_daily):
        assert "LessThan(created_at" in _formatted(job(spark, small_dir))


@pytest.mark.parametrize("job", [star_jobs.fact_booking, star_jobs.lookup_surrogate_keys, quality_jobs.overlapping_user_bookings,
                                 quality_jobs.peak_concurrent_bookings])
def test_exported_bookings_are_cleaned_once(spark, small_dir, job):
    """The plan reads the stored result of the cleaning, not the export again."""
    assert "booking.parquet" not in _formatted(job(spark, small_dir))


def test_users_meet_one_row_per_day(spark):
    # Made-up bookings: one shared account holds all of them, on two days.
    rows = [(1, k, f"2023-03-0{1 + k % 2} 10:00:00") for k in range(1000)]
    booking = spark.createDataFrame(rows, "user_id long, booking_id long, at string").selectExpr("user_id", "booking_id", "cast(at as timestamp) created_at")
    users = spark.createDataFrame([(1, None, 5, "active", "FALSE")], schemas.USERS)
    assert sorted((r.company_id, r.bookings) for r in star.booking_days(booking, users).collect()) == [(5, 500), (5, 500)]


def test_far_off_end_of_a_reservation(spark):
    """A mistyped end year gives its hours without one long array."""
    rows = spark.sql("""select 1 as company_id, 1 as user_id, 1 as booking_id, timestamp'2023-01-01 10:30:00' as booking_start_time, timestamp'2123-01-01 10:30:00' as booking_end_time
                        union all select 1, 2, 2, timestamp'2023-01-01 11:00:00', timestamp'2023-01-01 12:00:00'""")
    hours = intervals.hourly_occupancy(rows)
    total = hours.agg({"occupied": "sum", "*": "count"}).first()
    assert sorted(total) == [876_577, 876_578]


def test_ranked_dedup_prunes_before_shuffle(spark, small_dir):
    plan = _plan(star_jobs.clean_booking(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_session_zone(spark, medium_dir):
    before = sorted(map(tuple, star_jobs.transform_booking(spark, medium_dir).collect()))
    hourly = sorted(map(tuple, quality_jobs.hourly_desk_occupancy(spark, medium_dir).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert sorted(map(tuple, star_jobs.transform_booking(spark, medium_dir).collect())) == before
        assert sorted(map(tuple, quality_jobs.hourly_desk_occupancy(spark, medium_dir).collect())) == hourly
        typed = quality_jobs.csv_scan_typed(spark, medium_dir).where("created_at is not null").selectExpr("unix_micros(created_at)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert typed == quality_jobs.csv_scan_typed(spark, medium_dir).where("created_at is not null").selectExpr("unix_micros(created_at)").first()[0]
