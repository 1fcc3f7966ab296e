"""Judging deliveries of CSV files as a whole: a delivery is loaded completely or held completely.

Rejected lines and lines that refer to unknown companies or users count against a delivery. What a run
stores is one version of the store table ``deliveries``: all of it appears, or nothing. ``read_deliveries``
reads the versions together. A delivery that was stored before with the same lines is not stored again, unless
it was held and is now good enough.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.sources import csv_lines
from seatwise.sources.store import ParquetStore

STORED = "deliveries"


def read_deliveries(store: ParquetStore, table: str) -> DataFrame:
    """Everything that all runs stored in ``table``: company, users, booking, quarantine, held or verdicts."""
    return store.spark.read.parquet(*(f"{version}/{table}" for version in store.versions(STORED)))


def orphans(judged: DataFrame, company: DataFrame, users: DataFrame) -> DataFrame:
    """(file_name, orphans): accepted lines whose company or user neither the cleaned tables nor their delivery know.

    References are counted by file and key before they are looked up, so a key with many lines brings one row per file.
    """
    def unknown(kind: str, reference: str, target: str, key: str, known: DataFrame) -> DataFrame:
        keys = lambda k, c: csv_lines.accepted_rows(judged, k).select("file_name", delivery_of("file_name").alias("delivery"), F.col(c).alias("key"))
        asked = keys(kind, reference).where("key is not null").groupBy("file_name", "delivery", "key").agg(F.count("*").alias("n"))
        return (
            asked.join(known.select(F.col(key).alias("key")).distinct(), "key", "left_anti")
            .join(keys(target, key).select("delivery", "key").distinct(), ["delivery", "key"], "left_anti")
            .select("file_name", "n")
        )

    found = unknown("users", "company_id", "company", "company_id", company).union(unknown("booking", "user_id", "users", "rn", users))
    return found.groupBy("file_name").agg(F.sum("n").alias("orphans"))


def delivery_of(file_name: str):
    """The folder of a file: everything before the last slash."""
    return F.regexp_replace(file_name, r"/[^/]*\z", "")


def gate_deliveries(lines: DataFrame, company: DataFrame, users: DataFrame, store: ParquetStore, max_bad_share: float = 0.05) -> DataFrame:
    """(file_name, lines, rejected, orphans, loaded) for each file, after storing its delivery.

    A delivery is loaded if its rejected lines and orphans are at most ``max_bad_share`` of its data lines. Accepted
    lines of a loaded delivery are stored typed, by file kind, and its rejected lines in ``quarantine``; a
    held delivery is stored line by line in ``held``. A delivery without data lines is loaded.
    """
    judged = csv_lines.judge(csv_lines.split_lines(lines)).checkpoint()
    counts = judged.groupBy("file_name").agg(F.count("*").alias("lines"), F.count_if(~F.col("accepted")).alias("rejected"))
    files = lines.groupBy("file_name").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("file_name", "line_no", "line")).alias("content"))
    files = files.join(counts, "file_name", "left").join(orphans(judged, company, users), "file_name", "left").na.fill(0, ["lines", "rejected", "orphans"])
    files = files.withColumn("delivery", delivery_of("file_name")).checkpoint()
    bad, allowed = F.sum(F.col("rejected") + F.col("orphans")), F.sum("lines") * F.lit(Decimal(str(max_bad_share)))
    verdicts = files.groupBy("delivery").agg((bad <= allowed).alias("loaded"), F.sum("n").alias("n"), F.bit_xor("content").alias("content"))

    fresh = verdicts
    if store.has(STORED):
        before = read_deliveries(store, "verdicts").alias("b")
        same = [F.col(f"b.{c}") == F.col(f"v.{c}") for c in ("delivery", "n", "content")]
        fresh = verdicts.alias("v").join(before, [*same, F.col("b.loaded") | ~F.col("v.loaded")], "left_anti")
    fresh = fresh.checkpoint()
    if fresh.limit(1).count():
        of = lambda rows, chosen: rows.withColumn("delivery", delivery_of("file_name")).join(fresh.where(chosen).select("delivery"), "delivery", "left_semi").drop("delivery")
        loaded = of(judged, "loaded")
        typed = {kind: csv_lines.accepted_rows(loaded, kind) for kind in schemas.FILE_KINDS}
        store.write_together(STORED, typed | {"quarantine": csv_lines.quarantine_rows(loaded), "held": of(lines, "not loaded"), "verdicts": fresh})
    return files.join(verdicts.select("delivery", "loaded"), "delivery").select("file_name", "lines", "rejected", "orphans", "loaded")
