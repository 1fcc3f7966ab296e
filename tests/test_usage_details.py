"""Desk numbers, event paths, JSON properties and similar names, each compared with a plain version."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seatwise.functions import normalize_name
from seatwise.jobs import event_jobs, inputs, quality_jobs, usage_jobs
from seatwise.operators.desks import STAYS, assign_desks
from seatwise.operators.names import similar_names
from seatwise.plans import events


def lowest_free(stays):
    """Desk of each stay by scanning all desks of its company."""
    found, desks = {}, {}
    for stay in sorted(stays, key=lambda s: (s[0], s[3], s[4], s[1], s[2])):
        until = desks.setdefault(stay[0], [])
        desk = next((k for k, end in enumerate(until) if end <= stay[3]), len(until))
        until[desk : desk + 1] = [stay[4]]
        found[stay[:3]] = desk + 1
    return found


def test_desks_of_made_up_stays(spark):
    draw, start = random.Random(8), dt.datetime(2023, 1, 2)
    stays = []
    for k in range(3000):
        begin = start + dt.timedelta(minutes=30 * draw.randint(0, 1500))
        stays.append((draw.choice([1, 1, 1, 2, 3]), k % 50, k, begin, begin + dt.timedelta(minutes=draw.choice([30, 60, 480, 1500]))))
    stays += [(4, 1, 9001, start, dt.datetime(2300, 1, 1)), (4, 1, 9002, start, start + dt.timedelta(hours=1)), (4, 1, 9003, start + dt.timedelta(hours=1), start + dt.timedelta(hours=2))]
    got = {(r.company_id, r.user_id, r.booking_id): r.desk for r in assign_desks(spark.createDataFrame(stays, STAYS)).collect()}
    assert got == lowest_free(stays)
    assert assign_desks(spark.createDataFrame([], STAYS)).count() == 0


def test_desks_of_bookings(spark, odd_dir):
    rows = [tuple(r) for r in usage_jobs.desk_assignment(spark, odd_dir).collect()]
    assert len(rows) > 500 and {r[:3]: r[5] for r in rows} == lowest_free([r[:5] for r in rows])
    assert len(rows) == inputs.reservations(spark, odd_dir).where("company_id is not null").count()


@pytest.mark.parametrize(("text", "types"), [
    (None, {("$", "missing"): 1}), ("", {("$", "invalid"): 1}), (" 1 ", {("$", "number"): 1}), ("01", {("$", "invalid"): 1}), ("1 2", {("$", "invalid"): 1}),
    ("NaN", {("$", "invalid"): 1}), ('{"a": 1, "a": 2}', {("$", "invalid"): 1}), ("\"a\tb\"", {("$", "invalid"): 1}), ("9" * 5000, {("$", "number"): 1}), ("[" * 200_000, {("$", "invalid"): 1}),
    ('{"a b": [1, null, {"C": true}, []], "": "x"}', {("$", "object"): 1, ("$.a b", "array"): 1, ("$.a b[*]", "number"): 1, ("$.a b[*]", "null"): 1, ("$.a b[*]", "object"): 1, ("$.a b[*].C", "boolean"): 1, ("$.a b[*]", "array"): 1, ("$.", "string"): 1}),
])
def test_value_types(text, types):
    assert events.value_types(text) == types


def test_property_profile(spark, odd_dir):
    rows = [("[1, 2]",), ("[1]",), ("[]",), (None,), ("x",), (None,)]
    got = {tuple(r) for r in events.json_profile(spark.createDataFrame(rows, "props string"), "props").collect()}
    assert got == {("$", "array", 3, 3), ("$[*]", "number", 3, 2), ("$", "missing", 2, 2), ("$", "invalid", 1, 1)}
    found = event_jobs.event_props_profile(spark, odd_dir)
    assert found.where("path = '$'").agg(F.sum("row_count")).first()[0] == spark.read.parquet(f"{odd_dir}/events.parquet").count()


def test_frequent_paths_match_brute_force(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/events.parquet")
    seen, counts = {}, Counter()
    for row in {(r.user_id, r.ts, r.event_id, r.event_type) for r in table.collect()}:
        if None not in (row[0], row[1], row[3]):
            seen.setdefault((row[0], row[1].date()), []).append(((row[1], row[2] is not None, row[2] or 0, row[3]), row[3]))
    for steps in seen.values():
        kinds = [kind for _, kind in sorted(steps)]
        counts.update({path for size in range(2, len(kinds) + 1) for path in combinations(kinds, size)})
    expected = {(path, n) for path, n in counts.items() if 100 * n >= len(seen)}
    got = event_jobs.frequent_event_paths(spark, odd_dir).collect()
    assert {(tuple(r.path), r.visits) for r in got} == expected and len(got) == len(expected) > 20
    assert got[0].visit_share == got[0].visits / len(seen)
    assert events.frequent_paths(events.visits(table.limit(0))).count() == 0


def test_similar_names_match_all_pairs(spark, odd_dir):
    draw = random.Random(2)
    names = {"".join(draw.choice("ab é") for _ in range(draw.randint(0, 9))) for _ in range(250)} | {"", "a", "日本語の会社", "日本語会社"}
    pieces = {name: {f" {name} "[i : i + 3] for i in range(len(name))} for name in names}

    def pairs(pieces):
        both = ((a, b, len(pieces[a] & pieces[b]), len(pieces[a] | pieces[b])) for a, b in combinations(sorted(pieces), 2))
        return sorted((a, b, shared / either) for a, b, shared, either in both if either and 2 * shared >= either)

    assert sorted(map(tuple, similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect())) == pairs(pieces)
    assert sorted(map(tuple, similar_names(spark.createDataFrame([(n,) for n in names], "name string"), block_names=40).collect())) == pairs(pieces)
    companies = inputs.clean_company(spark, odd_dir).select("company_id", normalize_name("company_name")).toDF("id", "name").where("name is not null").toPandas()
    pieces = {name: {f" {name} "[i : i + 3] for i in range(len(name))} for name in companies["name"]}
    ids = companies.groupby("name")["id"].min()
    got = sorted((r.name_a, r.name_b, r.similarity, r.company_id_a, r.company_id_b) for r in quality_jobs.misspelled_company_names(spark, odd_dir).collect())
    assert got == [(a, b, s, ids[a], ids[b]) for a, b, s in pairs(pieces)]
