"""Deliveries are loaded or held whole, once."""

import csv
from collections import defaultdict

import pytest

from seatwise.jobs import inputs, load_jobs
from seatwise.jobs.sql import load_all
from seatwise.plans.deliveries import gate_deliveries, read_deliveries
from seatwise.sources import tables
from seatwise.sources.store import ParquetStore
from tests.compare import duck

HEADERS = {"company": "company_id,status,created_at,company_name", "users": "rn,created_at,company_id,status,demo_user",
           "booking": "user_id,booking_id,created_at,status,checkin_status,booking_start_time,booking_end_time,is_demo"}
LINES = "file_name string, line_no long, line string"


def expected(folder):
    """Verdicts from the reference statements for lines and cleaned tables, and plain CSV reading."""
    sql = load_all()
    accepted = {(r.file_name, r.line_no): r.accepted for r in duck(folder, sql["parse_upload_with_quarantine"]).itertuples()}
    text = {(r.file_name, r.line_no): r.line for r in duck(folder, "select distinct file_name, line_no, line from upload_lines").itertuples()}
    known = {"users": set(duck(folder, sql["clean_company"])["company_id"]), "booking": set(duck(folder, sql["clean_users"])["rn"])}
    split = {k: (k[0].rsplit("/", 1)[0], k[0].rsplit("/", 1)[1][:-4], next(csv.reader([text[k]]))) for k, good in accepted.items() if good}
    brought = {(folder, kind, int(fields[0])) for folder, kind, fields in split.values()}
    files, totals = {name: [0, 0, 0] for name, _ in text}, defaultdict(lambda: [0, 0])
    for key, good in accepted.items():
        bad = not good
        files[key[0]][0] += 1
        files[key[0]][1] += bad
        if good and split[key][1] != "company":
            delivery, kind, fields = split[key]
            reference, target = (fields[2], "company") if kind == "users" else (fields[0], "users")
            bad = reference != "" and int(reference) not in known[kind] and (delivery, target, int(reference)) not in brought
            files[key[0]][2] += bad
        totals[key[0].rsplit("/", 1)[0]][0] += 1
        totals[key[0].rsplit("/", 1)[0]][1] += bad
    return sorted((name, *n, 20 * totals[name.rsplit("/", 1)[0]][1] <= totals[name.rsplit("/", 1)[0]][0]) for name, n in files.items())


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_verdicts_and_stored_lines(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    lines, store = tables.read_upload_lines(spark, folder), ParquetStore(spark, scratch)
    run = lambda: sorted(map(tuple, gate_deliveries(lines, inputs.clean_company(spark, folder), inputs.clean_users(spark, folder), store).collect()))
    first = run()
    assert first == expected(folder) == run() and len(store.versions("deliveries")) == 1
    good = {r[0] for r in first if r[4]}
    assert sum(read_deliveries(store, kind).count() for kind in HEADERS) == sum(r[1] - r[2] for r in first if r[4])
    assert read_deliveries(store, "quarantine").count() == sum(r[2] for r in first if r[4])
    assert read_deliveries(store, "held").count() == sum(r.file_name not in good for r in lines.select("file_name").collect())


def test_held_delivery_is_loaded_once_its_company_is_known(spark, scratch):
    """Lines made up for the test: ``a`` is sound, ``b`` refers to company 9, ``c`` has no data lines."""
    rows = [(f"{d}/{kind}.csv", 1, header) for d in "abc" for kind, header in HEADERS.items()]
    rows += [("a/company.csv", 2, "5,active,,E"), ("a/users.csv", 2, "1,,5,active,false"), ("a/booking.csv", 2, "1,1,,confirmed,,,,false"), ("a/booking.csv", 3, "")]
    rows += [("b/users.csv", 2, "2,,9,active,false"), ("b/users.csv", 3, "3,,,active,false")]
    lines, store = spark.createDataFrame(rows, LINES), ParquetStore(spark, scratch)
    users = spark.createDataFrame([], "rn long")
    gate = lambda ids: {r.file_name: tuple(r)[1:] for r in gate_deliveries(lines, spark.createDataFrame([(i,) for i in ids], "company_id long"), users, store).collect()}
    first = gate([1])
    assert first["a/booking.csv"] == (1, 0, 0, True) and first["b/users.csv"] == (2, 0, 1, False) and first["b/booking.csv"] == (0, 0, 0, False)
    assert first["c/users.csv"] == (0, 0, 0, True) and [r.rn for r in read_deliveries(store, "users").collect()] == [1]
    assert gate([1, 9])["b/users.csv"] == (2, 0, 0, True) and gate([1]) == first
    assert sorted(r.rn for r in read_deliveries(store, "users").collect()) == [1, 2, 3]
    assert gate_deliveries(lines.limit(0), users.withColumnRenamed("rn", "company_id"), users, store).count() == 0
