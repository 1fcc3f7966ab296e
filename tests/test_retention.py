"""Users in common to two periods, estimated from stored summaries, against exact counts."""

import uuid
from itertools import combinations

from pyspark.sql import functions as F

from seatwise.jobs import inputs, report_jobs
from seatwise.plans import retention
from seatwise.sources.store import ParquetStore


def test_pairs_of_months(spark, medium_dir):
    days = inputs.booking_days(spark, medium_dir).where("created_date is not null")
    rows = days.select(F.trunc("created_date", "month").alias("month"), "user_id").distinct().toPandas()
    users = {month: set(part) for month, part in rows.groupby("month")["user_id"]}
    got = {(r.month_a, r.month_b): r for r in report_jobs.retained_users_any_period(spark, medium_dir).collect()}
    assert set(got) == set(combinations(sorted(users), 2))
    for (a, b), row in got.items():
        either, both = len(users[a] | users[b]), len(users[a] & users[b])
        assert abs(row.users_either - either) <= 0.05 * either and abs(row.retained_users - both) <= 0.05 * either


def test_months_are_added_and_replaced(spark, scratch):
    # Made-up users: January is stored twice, then February is added.
    store = ParquetStore(spark, f"{scratch}/{uuid.uuid4().hex}")
    days = lambda month, ids: spark.range(*ids).selectExpr("id AS user_id", f"DATE '2023-{month}-05' AS created_date")
    for month, ids in (("01", (0, 10)), ("01", (0, 1000)), ("02", (500, 2000))):
        retention.add_months(days(month, ids), store)
    (row,) = retention.retained_by_month(retention.summaries(store)).collect()
    assert abs(row.users_either - 2000) < 40 and abs(row.retained_users - 500) < 60
