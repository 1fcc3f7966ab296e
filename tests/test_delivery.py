"""Splitting delivered lines, and what the parsing and profiling jobs store."""

from pyspark.sql import functions as F

from seatwise.functions import csv_fields
from seatwise.jobs import quality_jobs
from seatwise.operators.identity import identity_groups
from seatwise.plans.pipeline import load_deliveries
from seatwise.session import job_dir
from seatwise.sources.store import ParquetStore


def test_fields_of_hand_written_lines(spark):
    long = "y" * 100_000
    cases = {
        ",12,x": [None, "12", "x"], ",,x": [None, None, "x"], "a,b,": ["a", "b", None], '"a,b",c': ["a,b", "c"],
        '"say ""hi""",1': ['say "hi"', "1"], f'1,"{long}"': ["1", long], ",": [None, None],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in rows} == cases


def test_deliveries_are_stored(spark, scratch):
    lines = [("d/company.csv", 1, "company_id,status,created_at,company_name"), ("d/company.csv", 2, '7,active,2023-01-02 03:04:05 UTC,"A, B"'),
             ("d/company.csv", 3, ",active,,C"), ("d/company.csv", 4, "8,active")]
    store = ParquetStore(spark, scratch)
    out = load_deliveries(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), store)
    assert sorted((r.line_no, r.reason) for r in out.collect()) == [(2, None), (3, "bad_key"), (4, "field_count")]
    assert [(r.company_id, r.company_name) for r in store.read("delivered_company").collect()] == [(7, "A, B")]
    assert sorted((r.line, r.reason) for r in store.read("quarantine").collect()) == [(",active,,C", "bad_key"), ("8,active", "field_count")]
    assert store.read("delivered_users").count() == store.read("delivered_booking").count() == 0


def test_profile_stores_repeated_keys_and_categories(spark, small_dir):
    quality_jobs.profile_raw_inputs(spark, small_dir)
    store = ParquetStore(spark, job_dir(spark, "profile"))
    assert store.read("duplicate_keys_booking").where(F.col("count") < 2).count() == 0
    assert {r.column_name for r in store.read("category_values").collect()} == {"status", "checkin_status"}


def test_long_chain_of_names_resolves(spark):
    rows = [(i, f"name {i + side}") for i in range(2000) for side in (0, 1)] + [(5000, "Acme"), (5001, "ACME\t")]
    got = {r.company_id: r.group_id for r in identity_groups(spark.createDataFrame(rows, "company_id long, company_name string")).collect()}
    assert {got[i] for i in range(2000)} == {0}
    assert got[5000] == got[5001] == 5000
