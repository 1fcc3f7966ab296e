"""Clustered files hold the whole fact, and filters skip most of them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.jobs import inputs, load_jobs
from seatwise.plans.clustering import export_clustered_fact
from seatwise.sources.store import ParquetStore


def shares(fact, files):
    """Mean share of files that may hold a row's company, its date, and both."""
    total, n = [0, 0, 0], 0
    for r in fact.where("company_id is not null and created_date is not null").groupBy("company_id", "created_date").count().collect():
        company = {f.file_name for f in files if f.min_company_id is not None and f.min_company_id <= r.company_id <= f.max_company_id}
        date = {f.file_name for f in files if f.min_created_date is not None and f.min_created_date <= r.created_date <= f.max_created_date}
        total = [t + r["count"] * len(s) / len(files) for t, s in zip(total, (company, date, company & date))]
        n += r["count"]
    return [t / n for t in total]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_filters_skip_files(spark, request, folder):
    folder = request.getfixturevalue(folder)
    fact = inputs.star_from_dir(spark, folder).fact_booking
    files = load_jobs.clustered_fact_export(spark, folder).collect()
    back = load_jobs.ParquetStore(spark, load_jobs.job_dir(spark, "export")).read("fact_booking_clustered")
    assert back.schema.simpleString() == fact.schema.simpleString()
    assert back.exceptAll(fact).count() == fact.exceptAll(back).count() == 0
    assert sum(f.row_count for f in files) == back.count()
    if back.count() >= 1000:
        company, date, both = shares(fact, files)
        assert len(files) >= 16 and company <= 0.6 and date <= 0.6 and both <= 0.3, (len(files), company, date, both)


def test_large_company_and_busy_day(spark, scratch):
    """Two fifths of the bookings belong to one company, and two fifths to one day."""
    day = F.when(F.col("id") % 5 < 2, F.lit(dt.date(2023, 3, 1))).otherwise(F.date_add(F.lit(dt.date(2023, 1, 1)), (F.xxhash64("id") % 90 + 90).cast("int")))
    company = F.when(F.pmod(F.hash("id"), F.lit(5)) < 2, 7).when(F.col("id") == 3, None).otherwise(F.pmod(F.hash("id"), F.lit(100))).cast("long")
    fact = spark.range(1500).select(F.col("id").alias("booking_id"), company.alias("company_id"), day.alias("created_date"))
    files = export_clustered_fact(fact, ParquetStore(spark, scratch)).collect()
    company, date, both = shares(fact, files)
    assert len(files) >= 16 and company <= 0.6 and date <= 0.6 and both <= 0.3, (len(files), company, date, both)
    assert export_clustered_fact(fact.limit(0), ParquetStore(spark, scratch)).count() == 0
