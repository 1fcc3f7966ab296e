"""Each job with reference SQL returns exactly the rows of that SQL, over sf0.01."""

import pytest

from seatwise.jobs import load_jobs, quality_jobs, report_jobs, star_jobs, stream_jobs, usage_jobs
from seatwise.jobs.sql import load_all
from tests.compare import assert_same_rows, duck

JOBS = {}
for module in (star_jobs, report_jobs, usage_jobs, quality_jobs, load_jobs, stream_jobs):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn

SQL = load_all()
ORDERED = {"headcount_daily", "headcount_daily_180d", "headcount_monthly", "rolling_7d_bookings", "rolling_28d_active_users"}
CASES = sorted(set(JOBS) & set(SQL))
# Jobs that write to the session's store or a database: checked once, over sf0.01.
WRITERS = {"load_star_schema", "nightly_booking_run", "star_partitioned_export", "upsert_booking_batch", "reconcile_load",
           "jdbc_overwrite", "jdbc_scan"}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, medium_dir, name):
    got = JOBS[name](spark, medium_dir)
    exp = duck(medium_dir, SQL[name])
    assert_same_rows(got, exp, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITERS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir)
    exp = duck(odd_dir, SQL[name])
    assert_same_rows(got, exp, ordered=name in ORDERED)
