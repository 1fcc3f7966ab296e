"""Hand-made exports with every edge case of the cleaning, star and report rules.

The rows are made up for the test. Parameters are the reporting defaults: calendar
2022-10-01 to 2023-05-30, reporting day 2023-05-31, 30-day threshold, rolling starts
in March 2023.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.jobs.inputs import build_star
from seatwise.operators import cleaning, history, star
from seatwise.plans import reports, sql_reports
from seatwise.sources.csv_files import read_csv

COMPANY = """company_id,status,created_at,company_name
1,active,2022-07-01 09:00:00.123456 UTC,Alder
1,active,2022-07-02 09:00:00 UTC,Alder
2,trial,2022-08-01 09:00:00.5 UTC,Birch
3,active,2022-09-01 09:00:00 UTC,Cedar
3,active,2022-09-01 09:00:00 UTC,Cedar Ltd
,active,2022-09-01 09:00:00 UTC,Nokey
"""

USERS = """rn,created_at,company_id,status,demo_user
1,2023-01-30 10:00:00 UTC,1,active,FALSE
2,2023-01-29 23:59:59.999999 UTC,1,active,false
2,2023-02-15 10:00:00 UTC,1,active,false
3,2022-10-01 10:00:00 UTC,1,active,TRUE
4,2022-10-01 10:00:00 UTC,1,inactive,FALSE
5,2022-10-01 10:00:00 UTC,2,active,FALSE
6,2022-10-01 10:00:00 UTC,3,active,FALSE
7,2022-10-01 10:00:00 UTC,1,active,maybe
8,2022-10-01 10:00:00 UTC,1,active,FALSE
x,2022-10-01 10:00:00 UTC,1,active,FALSE
"""

BOOKING = """user_id,booking_id,created_at,status,checkin_status,booking_start_time,booking_end_time,is_demo
1,100,2023-03-01 08:00:00.1 UTC,confirmed,in,2023-03-02 23:00:00 UTC,2023-03-03 01:00:00 UTC,FALSE
1,100,2023-03-02 08:00:00 UTC,confirmed,in,,,FALSE
1,101,2023-03-01 09:00:00 UTC,cancelled,missed,,,FALSE
2,100,2023-03-01 00:00:00 UTC,confirmed,in,,,FALSE
3,102,2023-03-07 23:59:59.999999 UTC,confirmed,in,,,TRUE
4,103,2023-03-08 00:00:00 UTC,confirmed,,,,FALSE
5,104,2023-04-06 08:00:00 UTC,confirmed,in,,,FALSE
6,105,2022-11-29 08:00:00 UTC,confirmed,in,,,FALSE
6,106,2022-11-30 08:00:00 UTC,confirmed,in,,,FALSE
6,107,2022-12-02 08:00:00 UTC,confirmed,in,,,FALSE
7,108,2023-05-31 08:00:00 UTC,confirmed,in,,,FALSE
7,109,junk,confirmed,in,,,FALSE
1,112,2023-03-20 08:00:00 UTC,confirmed,in,,,FALSE
99,110,2023-03-01 08:00:00 UTC,held,in,,,FALSE
,111,2023-03-01 08:00:00 UTC,confirmed,in,,,FALSE
1,,2023-03-01 08:00:00 UTC,confirmed,in,,,FALSE
"""

D = dt.date


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    out = {}
    for name, text in (("company", COMPANY), ("users", USERS), ("booking", BOOKING)):
        path = os.path.join(root, f"{name}.csv")
        with open(path, "w") as fh:
            fh.write(text)
        out[name] = read_csv(spark, path, schemas.FILE_KINDS[name])
    return out


@pytest.fixture(scope="module")
def star_tables(spark, exports):
    return build_star(exports["booking"], exports["company"], exports["users"], spark)


def test_typed_scan_keeps_rows_with_bad_fields(exports):
    users = exports["users"]
    assert users.count() == 10
    assert users.where(F.col("rn").isNull()).count() == 1
    booking = exports["booking"]
    assert booking.where(F.col("booking_id") == 109).first()["created_at"] is None


def test_cleaning_counts(exports):
    assert cleaning.clean_booking(exports["booking"]).count() == 13
    assert cleaning.clean_company(exports["company"]).count() == 4
    assert cleaning.clean_users(exports["users"]).count() == 8


def test_earliest_duplicate_survives(exports):
    users = cleaning.clean_users(exports["users"])
    row = users.where(F.col("rn") == 2).first()
    assert row["created_at"] == dt.datetime(2023, 1, 29, 23, 59, 59, 999999)


def test_dimensions(star_tables):
    assert star_tables.dim_date.count() == 242
    assert sorted(r.userID for r in star_tables.dim_user.collect()) == [1, 2, 5, 6, 8]
    created = {r.userID: r.created for r in star_tables.dim_user.collect()}
    assert created[2] == D(2023, 1, 29)
    assert sorted((r.company_id, r.company_name) for r in star_tables.dim_company.collect()) == [
        (1, "Alder"), (3, "Cedar"), (3, "Cedar Ltd")]
    assert {r.checkingstatus_name: r.checkingstatus_ID for r in star_tables.dim_checkingstatus.collect()} == {
        "in": 1, "missed": 2, None: 3}
    assert {r.status_name: r.status_ID for r in star_tables.dim_status.collect()} == {
        "cancelled": 1, "confirmed": 2, "held": 3}


def test_fact(star_tables):
    fact = star_tables.fact_booking
    assert fact.count() == 12
    assert fact.where(F.col("booking_id") == 110).count() == 0
    r = fact.where(F.col("booking_id") == 103).first()
    assert r["checkingstatus_id"] is None and r["status"] == "inactive"
    assert fact.where(F.col("booking_id") == 109).first()["created_date"] is None


def test_reports(spark, star_tables):
    fact, cal = star_tables.fact_booking, star_tables.dim_date
    daily = {r.date: r.unique_users for r in reports.headcount(fact, cal, months=6).collect()}
    assert daily == {D(2023, 3, 1): 2, D(2022, 11, 30): 1, D(2022, 12, 2): 1, D(2023, 3, 7): 1,
                     D(2023, 3, 8): 1, D(2023, 3, 20): 1, D(2023, 4, 6): 1}
    d180 = {r.date: r.unique_users for r in reports.headcount(fact, cal, months=None, days=180).collect()}
    assert d180 == {k: v for k, v in daily.items() if k != D(2022, 11, 30)}
    monthly = {r.month_start: r.unique_users for r in reports.monthly_headcount(fact).collect()}
    assert monthly == {D(2022, 12, 1): 1, D(2023, 3, 1): 4, D(2023, 4, 1): 1, D(2023, 5, 1): 1}
    first = reports.first_booking(fact)
    got = {r.user_id: r.first_booking_date for r in first.collect()}
    assert got == {1: D(2023, 3, 1), 2: D(2023, 3, 1), 3: D(2023, 3, 7), 4: D(2023, 3, 8), 5: D(2023, 4, 6),
                   6: D(2022, 11, 29), 7: D(2023, 5, 31)}
    slow = reports.slow_first_booking(first, star_tables.dim_user, star_tables.dim_company, 30)
    assert sorted(tuple(r) for r in slow.collect()) == [(2, 1, "Alder"), (6, 3, "Cedar"), (6, 3, "Cedar Ltd")]
    by_company = reports.count_by_company(slow)
    assert sorted(tuple(r) for r in by_company.collect()) == [(1, "Alder", 1), (3, "Cedar", 1), (3, "Cedar Ltd", 1)]
    rolling = [r.booking_count for r in reports.rolling_bookings(fact, cal, D(2023, 3, 1), D(2023, 3, 31), 7).collect()]
    assert rolling == [4] + [2] * 6 + [1] + [0] * 5 + [1] * 7 + [0] * 10 + [1]


def test_sql_statements_agree_with_reports(spark, star_tables):
    sql_reports.register_views(star_tables.tables())
    fact, cal = star_tables.fact_booking, star_tables.dim_date
    for months in (2, 6):
        assert sql_reports.headcount_daily(spark, D(2023, 5, 31), months).collect() == reports.headcount(fact, cal, months=months).collect()
    for days in (0, 30, 59):
        slow = reports.slow_first_booking(reports.first_booking(fact), star_tables.dim_user, star_tables.dim_company, days)
        assert sorted(map(tuple, sql_reports.slow_first_booking(spark, days).collect())) == sorted(map(tuple, slow.collect()))
    got = sql_reports.rolling_7d_bookings(spark, D(2023, 3, 1), D(2023, 3, 9)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, reports.rolling_bookings(fact, cal, D(2023, 3, 1), D(2023, 3, 9)).collect()))


def test_user_versions_and_bookings_between_them(spark):
    # Made-up users: 1 moves company, repeats a row, and moves back.
    users = spark.createDataFrame(
        [(1, D(2023, m, 1), c, "active", None) for m, c in ((1, 5), (2, 5), (3, 6), (3, 7), (4, 5))] + [(2, None, 5, "active", None)],
        "rn long, created_at date, company_id long, status string, demo_user string").withColumn("created_at", F.col("created_at").cast("timestamp"))
    versions = history.user_history(users)
    assert [(r.company_id, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in versions.orderBy("valid_from").collect()] == [
        (5, 1, 3, False), (6, 3, 4, False), (5, 4, None, True)]
    booking = spark.createDataFrame([(1, 1, D(2022, 12, 1)), (1, 2, None), (1, 3, D(2023, 3, 1)), (1, 4, D(2023, 9, 1)), (2, 5, D(2023, 3, 1))],
                                    "user_id long, booking_id long, created_at date").withColumn("created_at", F.col("created_at").cast("timestamp"))
    assert {r.booking_id: r.company_id for r in history.bookings_as_of(booking, versions).collect()} == {1: None, 2: None, 3: 6, 4: 5}


def test_calendar_rejects_reversed_bounds(spark):
    with pytest.raises(ValueError):
        star.dim_date(spark, D(2023, 5, 30), D(2022, 10, 1))


def test_calendar_leap_day(spark):
    cal = star.dim_date(spark, D(2024, 2, 28), D(2024, 3, 1)).collect()
    assert [r.date for r in cal] == [D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1)]
    assert [(r.weekday, r.day_of_week, r.quarter) for r in cal] == [("Wed", 3, 1), ("Thu", 4, 1), ("Fri", 5, 1)]


def test_empty_exports(spark, exports):
    empty = {k: v.limit(0) for k, v in exports.items()}
    s = build_star(empty["booking"], empty["company"], empty["users"], spark)
    assert s.fact_booking.count() == 0
    assert reports.headcount(s.fact_booking, s.dim_date).count() == 0
    assert [r.booking_count for r in reports.rolling_bookings(s.fact_booking, s.dim_date, D(2023, 3, 1), D(2023, 3, 31)).collect()] == [0] * 31
