"""Queries that share intermediate results leave no copy of them behind."""

import gc
import os
import time
from urllib.parse import urlparse

import pytest

from seatwise.jobs import load_jobs, quality_jobs, star_jobs


def _files(spark) -> set[str]:
    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("job", [star_jobs.fact_booking, star_jobs.lookup_surrogate_keys, load_jobs.sql_reports, quality_jobs.star_integrity_audit])
def test_no_copy_stays(spark, small_dir, job):
    before = _files(spark)
    assert job(spark, small_dir).count() > 0
    for view in spark.catalog.listTables():
        spark.catalog.dropTempView(view.name)
    for _ in range(60):  # Spark removes a checkpoint once nothing refers to it any more
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if not _files(spark) - before:
            break
        time.sleep(0.5)
    assert not _files(spark) - before
