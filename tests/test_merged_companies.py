"""One company id per organisation, with the users and bookings of all its former ids."""

from collections import Counter

from seatwise import schemas
from seatwise.jobs import inputs, load_jobs, quality_jobs
from seatwise.plans.merged_companies import merge_companies, with_kept_ids
from seatwise.plans.pipeline import STAR_TABLES
from seatwise.session import job_dir
from seatwise.sources import tables
from seatwise.sources.store import ParquetStore


def test_counts_are_sums_over_the_merged_ids(spark, scratch, odd_dir):
    folder = odd_dir
    got = sorted(map(tuple, load_jobs.merge_duplicate_companies(spark, folder).collect()))
    group = {r.company_id: r.group_id for r in quality_jobs.company_identity_groups(spark, folder).collect()}
    star = inputs.star_from_dir(spark, folder)
    total = lambda df: Counter(group.get(r.company_id) for r in df.select("company_id").collect())
    users, bookings, ids = total(star.dim_user), total(star.fact_booking), Counter(group.values())
    assert got == sorted((g, n, users[g], bookings[g]) for g, n in ids.items()) and max(ids.values()) > 1

    merged, again = ParquetStore(spark, job_dir(spark, "merged")), ParquetStore(spark, scratch)
    kept = merged.read("merged_star", "company_ids")
    assert {r.company_id: r.kept_id for r in kept.collect()} == group
    company, people = (with_kept_ids(clean(spark, folder), kept) for clean in (inputs.clean_company, inputs.clean_users))
    merge_companies(tables.read_booking(spark, folder), company, people, again)
    for table in STAR_TABLES:
        a, b = merged.read("merged_star", table), again.read("merged_star", table)
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_companies_made_up_for_the_test(spark, scratch):
    """Ids 3, 5 and 8 are linked through two names; 9 stands alone; user 4 works for an unlisted company."""
    company = spark.createDataFrame([(3, "active", None, "Acme"), (5, "active", None, " ACME "), (5, "trial", None, "Apex"), (8, "active", None, "apex"), (9, None, None, None)],
                                    schemas.COMPANY)
    users = spark.createDataFrame([(1, None, 3, "active", "false"), (2, None, 8, "active", "false"), (3, None, None, "active", "false"), (4, None, 77, "active", "false")], schemas.USERS)
    booking = spark.createDataFrame([(u, b, None, "confirmed", None, None, None, "false") for u, b in [(1, 1), (2, 2), (2, 3), (3, 4), (4, 5)]], schemas.BOOKING)
    got = sorted(map(tuple, merge_companies(booking, company, users, ParquetStore(spark, scratch)).collect()))
    assert got == [(3, 3, 2, 3), (9, 1, 0, 0)]
