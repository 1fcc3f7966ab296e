"""Loads into the versioned store: resume after a stop, idempotence, exports, merges, reconcile."""

import os

import pytest
from pyspark.sql import functions as F

from seatwise.jobs.inputs import clean_booking, clean_company, clean_users, star_from_dir
from seatwise.operators import checks
from seatwise.plans import pipeline
from seatwise.sources import tables
from seatwise.sources.store import ParquetStore
from tests.compare import assert_same_rows


def _counts(df):
    return dict(df.collect())


def test_load_reports_read_back_counts(spark, small_dir, scratch):
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    counts = _counts(pipeline.load_star_schema(spark, small_dir, store))
    expected = {k: v.count() for k, v in star_from_dir(spark, small_dir).tables().items()}
    assert counts == expected and counts["dim_date"] == 242


def test_rerun_after_stop_equals_one_run(spark, small_dir, scratch):
    booking = tables.read_booking(spark, small_dir)
    company = tables.read_company(spark, small_dir)
    users = tables.read_users(spark, small_dir)
    clean = ParquetStore(spark, os.path.join(scratch, "clean"))
    pipeline.load_star_schema(spark, small_dir, clean)
    stopped = ParquetStore(spark, os.path.join(scratch, "stopped"))
    full = pipeline.define_star(spark, booking, company, users)
    partial = stopped.new_version_path("star")
    full["dim_date"].write.parquet(f"{partial}/dim_date")
    full["fact_booking"].limit(5).write.parquet(f"{partial}/fact_booking")
    assert not stopped.has("star")
    pipeline.load_star_schema(spark, small_dir, stopped)
    pipeline.load_star_schema(spark, small_dir, stopped)
    for name in pipeline.STAR_TABLES:
        r = checks.reconcile(clean.read("star", name), stopped.read("star", name)).first()
        assert (r.missing_rows, r.extra_rows, r.columns_match) == (0, 0, True), name


def test_reconcile_catches_altered_copy(spark, small_dir):
    fact = star_from_dir(spark, small_dir).fact_booking
    altered = fact.withColumn("status", F.when(F.col("booking_id") % 7 == 0, F.lit("changed")).otherwise(F.col("status")))
    r = checks.reconcile(fact, altered.unionByName(fact.limit(3))).first()
    assert r.missing_rows > 0 and r.extra_rows == r.missing_rows + 3 and r.columns_match
    r2 = checks.reconcile(fact, fact.drop("status")).first()
    assert not r2.columns_match


def test_nightly_run_reconciles(spark, small_dir, scratch):
    store = ParquetStore(spark, os.path.join(scratch, "nightly"))
    rows = pipeline.nightly_booking_run(spark, small_dir, store).collect()
    assert len(rows) == 6
    assert all(r.missing_rows == 0 and r.extra_rows == 0 and r.columns_match for r in rows)
    assert store.has("report_headcount_daily") and store.has("profile_columns")


def test_partitioned_export(spark, small_dir, scratch):
    fact = star_from_dir(spark, small_dir).fact_booking
    store = ParquetStore(spark, os.path.join(scratch, "export"))
    counts = pipeline.export_fact_by_month(fact, store, "fact")
    assert counts.agg(F.sum("row_count")).first()[0] == fact.count()
    assert counts.where(F.col("booking_month").isNull()).count() <= 1
    back = store.read("fact").drop("booking_month")
    assert_same_rows(back.select(*fact.columns), fact.toPandas())


def test_upsert_is_idempotent_and_keeps_newer_rows(spark, medium_dir, scratch):
    store = ParquetStore(spark, os.path.join(scratch, "bookings"))
    base = clean_booking(spark, medium_dir)
    lines = tables.read_upload_lines(spark, medium_dir)
    once = pipeline.upsert_booking_batch(spark, base, lines, store).toPandas()
    twice = pipeline.upsert_booking_batch(spark, store.read("booking_clean"), lines, store)
    assert_same_rows(twice, once)
    keys = once[["user_id", "booking_id"]].drop_duplicates()
    assert len(keys) == len(once)
    assert len(once) >= base.count()


def test_nightly_run_fails_when_a_table_is_off(spark, small_dir, scratch, monkeypatch):
    write = pipeline.write_star
    short = lambda store, found: write(store, found | {"dim_user": found["dim_user"].where("userID % 2 = 0")})
    monkeypatch.setattr(pipeline, "write_star", short)
    with pytest.raises(RuntimeError, match="dim_user"):
        pipeline.nightly_booking_run(spark, small_dir, ParquetStore(spark, scratch))


def test_superseded_versions(spark, scratch):
    store = ParquetStore(spark, scratch)
    paths = [store.write("t", spark.range(n)) for n in range(3)]
    assert [p.rsplit("/")[-1] for p in store.superseded("t", keep=2)] == [paths[0].rsplit("/")[-1]]
    assert store.read("t").count() == 2


def test_incremental_load_counts_changes_once(spark, medium_dir, scratch):
    exports = {"booking": clean_booking(spark, medium_dir), "company": clean_company(spark, medium_dir), "users": clean_users(spark, medium_dir)}
    lines, store = tables.read_upload_lines(spark, medium_dir), ParquetStore(spark, scratch)
    first = {r.table_name: r for r in pipeline.incremental_star_load(spark, exports, lines, store).collect()}
    assert set(first) == set(pipeline.STAR_TABLES) and first["fact_booking"].added_rows > 0 and first["dim_date"].added_rows == 0
    merged = {kind: store.read(f"{kind}_clean") for kind in exports}
    again = pipeline.incremental_star_load(spark, merged, lines, store).collect()
    assert all((r.row_count, r.added_rows, r.removed_rows) == (first[r.table_name].row_count, 0, 0) for r in again)
