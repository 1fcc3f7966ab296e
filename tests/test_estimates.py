"""Estimates, samples, identity groups and models, checked against exact or brute-force answers."""

import math
from collections import defaultdict
from pyspark.sql import functions as F

from seatwise.functions import hours_between
from seatwise.jobs import inputs, quality_jobs, usage_jobs
from seatwise.operators.identity import identity_groups
from seatwise.plans import usage


def test_approx_daily_unique_users_within_five_percent(spark, medium_dir):
    approx = usage_jobs.approx_daily_unique_users(spark, medium_dir)
    exact = inputs.booking_days(spark, medium_dir).where(F.col("created_date").isNotNull()).groupBy(
        F.col("created_date").alias("date")).agg(F.count_distinct("user_id").alias("n"))
    j = exact.join(approx, "date", "full_outer").collect()
    assert all(r.n is not None and r.approx_unique_users is not None for r in j)
    assert all(abs(r.approx_unique_users - r.n) <= 0.05 * r.n for r in j)


def test_lead_quantiles_within_rank_error(spark, medium_dir):
    got = {r.company_id: r for r in usage_jobs.approx_lead_time_quantiles(spark, medium_dir).collect()}
    bu = inputs.booking_users(spark, medium_dir).where(
        F.col("company_id").isNotNull() & F.col("created_at").isNotNull() & F.col("booking_start_time").isNotNull())
    leads = defaultdict(list)
    for r in bu.select("company_id", hours_between("created_at", "booking_start_time").alias("h")).collect():
        leads[r.company_id].append(r.h)
    assert set(leads) == set(got)
    for cid, vals in leads.items():
        vals.sort()
        n = len(vals)
        assert got[cid].bookings == n
        for q, v in ((0.5, got[cid].p50_lead_hours), (0.9, got[cid].p90_lead_hours)):
            lo = sum(1 for x in vals if x < v - 1e-9)
            hi = sum(1 for x in vals if x <= v + 1e-9)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_booking_users_bounds(spark, medium_dir):
    got = {r.user_id: r.approx_bookings for r in usage_jobs.approx_top_booking_users(spark, medium_dir).collect()}
    pairs = inputs.clean_booking(spark, medium_dir).select("user_id", "booking_id")
    n = pairs.count()
    counts = {r.user_id: r["count"] for r in pairs.groupBy("user_id").count().collect()}
    for u, c in counts.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    assert all(abs(got[u] - counts[u]) <= 0.005 * n for u in got)


def test_sample_rate_per_company_and_seed(spark, medium_dir):
    bu = inputs.booking_users(spark, medium_dir)
    s1 = usage.stratified_sample(bu, 0.01, seed=1)
    s2 = usage.stratified_sample(bu, 0.01, seed=2)
    assert s1.join(bu.select("user_id", "booking_id"), ["user_id", "booking_id"], "left_anti").count() == 0
    sizes = {r.company_id: r["count"] for r in bu.groupBy("company_id").count().collect()}
    for sample in (s1, s2, usage_jobs.sampled_booking_audit(spark, medium_dir)):
        got = {r.company_id: r["count"] for r in sample.groupBy("company_id").count().collect()}
        for cid, n in sizes.items():
            assert abs(got.get(cid, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    keys1 = {(r.user_id, r.booking_id) for r in s1.select("user_id", "booking_id").collect()}
    keys2 = {(r.user_id, r.booking_id) for r in s2.select("user_id", "booking_id").collect()}
    assert keys1 != keys2


def _brute_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_form = defaultdict(list)
    for cid, name in rows:
        find(cid)
        if name is not None:
            by_form[_norm(name)].append(cid)
    for ids in by_form.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def _norm(name):
    import re

    return re.sub(r"\s+", " ", name.strip(" ")).casefold()


def test_identity_groups_match_union_find(spark, odd_dir):
    company = inputs.clean_company(spark, odd_dir)
    got = {r.company_id: (r.group_id, r.group_size) for r in identity_groups(company).collect()}
    exp = _brute_groups([(r.company_id, r.company_name) for r in company.collect()])
    assert got == exp


def test_identity_groups_chain_links(spark):
    # Made-up companies: 1~2 share a name, 2~3 share another (case and blanks differ), 4 alone.
    rows = [(1, "active", None, "Acme"), (2, "active", None, " ACME "), (2, "active", None, "Beta  Co"),
            (3, "active", None, "beta co"), (4, "active", None, "Straße"), (5, "active", None, "STRASSE"), (6, "active", None, None)]
    df = spark.createDataFrame(rows, "company_id bigint, status string, created_at timestamp, company_name string")
    got = {r.company_id: (r.group_id, r.group_size) for r in identity_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_company_identity_job_runs(spark, small_dir):
    assert quality_jobs.company_identity_groups(spark, small_dir).count() == inputs.clean_company(spark, small_dir).select("company_id").distinct().count()
