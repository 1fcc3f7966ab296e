"""Whole jobs: profile the exports, load the star, export, merge deliveries, the nightly run.

Loads write to a ``ParquetStore``: every write is a new committed version, and the six star
tables are committed together, so readers never see ids of one load with the fact of another;
so a rerun after a stop part-way replaces partial work instead of appending to
it, and running twice leaves what running once leaves. The cleaned bookings feed
three tables (two status dimensions and the fact); they are checkpointed once so
the exports are not re-read and re-deduplicated for each.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions import month_start
from seatwise.operators import checks, cleaning, profiling, star, transform
from seatwise.plans import reports
from seatwise.sources import csv_lines, tables
from seatwise.sources.store import ParquetStore

STAR_TABLES = ("dim_date", "dim_user", "dim_company", "dim_checkingstatus", "dim_status", "fact_booking")


def profile_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Profiling of the raw exports as DataFrames.

    ``columns``: (table_name, column_name, row_count, null_count, distinct_count);
    ``duplicate_keys_<table>``: repeated keys with counts; ``category_values``:
    booking status and check-in status values, null included.
    """
    out = {}
    cols = None
    for name in tables.EXPORTS:
        df = tables.read_export(spark, data_dir, name)
        p = profiling.column_profile(df, name)
        cols = p if cols is None else cols.unionByName(p)
        out[f"duplicate_keys_{name}"] = profiling.duplicate_keys(df, schemas.PROFILE_KEYS[name])
    out["columns"] = cols
    out["category_values"] = profiling.distinct_values(tables.read_booking(spark, data_dir), ["status", "checkin_status"])
    return out


def define_star(spark: SparkSession, booking: DataFrame, company: DataFrame, users: DataFrame,
                start=star.CALENDAR_START, end=star.CALENDAR_END) -> dict[str, DataFrame]:
    """The six star tables of one load, as DataFrames.

    The cleaned bookings are written once as a reliable checkpoint (in the session's
    checkpoint folder) and the dimensions and fact read from it, so the ids in the fact come from the very dimension rows written.
    """
    booking_c = cleaning.clean_booking(booking).checkpoint(eager=True)
    return star_of_clean(spark, booking_c, cleaning.clean_company(company), cleaning.clean_users(users), start, end)


def star_of_clean(spark: SparkSession, booking: DataFrame, company: DataFrame, users: DataFrame,
                  start=star.CALENDAR_START, end=star.CALENDAR_END) -> dict[str, DataFrame]:
    """The six star tables over exports that are clean already; ``booking`` is read several times and should be stored."""
    users_t = transform.transform_users(users)
    status = star.dim_status(booking).checkpoint(eager=True)
    checkin = star.dim_checkingstatus(booking).checkpoint(eager=True)
    keyed = star.attach_keys(transform.transform_booking(booking), status, checkin)
    return {
        "dim_date": star.dim_date(spark, start, end),
        "dim_user": star.dim_user(users_t),
        "dim_company": star.dim_company(transform.transform_company(company)),
        "dim_checkingstatus": checkin,
        "dim_status": status,
        "fact_booking": star.fact_booking(keyed, users_t),
    }


def write_star(store: ParquetStore, star_tables: dict[str, DataFrame]) -> DataFrame:
    """Commit the six tables as one load; return (table_name, row_count) read back from the store."""
    store.write_together("star", {name: star_tables[name] for name in STAR_TABLES})
    counts = [store.read("star", n).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in STAR_TABLES]
    return reduce(DataFrame.unionByName, counts)


def load_star_schema(spark: SparkSession, data_dir: str, store: ParquetStore) -> DataFrame:
    """Clean the exports, build calendar, dimensions and fact, write all six tables, report counts."""
    star_tables = define_star(
        spark,
        tables.read_booking(spark, data_dir),
        tables.read_company(spark, data_dir),
        tables.read_users(spark, data_dir),
    )
    return write_star(store, star_tables)


def export_fact_by_month(fact: DataFrame, store: ParquetStore, name: str = "fact_booking_by_month") -> DataFrame:
    """Write the fact partitioned by month of created_date (a null date is its own partition).

    A ``rebalance`` on the month lets adaptive execution split a month that is
    large and merge small ones, so files stay evenly sized. Returns
    (booking_month, row_count) read back from the written folder.
    """
    with_month = fact.withColumn("booking_month", month_start("created_date"))
    path = store.write(name, with_month.hint("rebalance", "booking_month"), partition_by=["booking_month"])
    back = store.spark.read.schema(with_month.schema).option("basePath", path).parquet(path)
    return back.groupBy("booking_month").agg(F.count("*").alias("row_count"))


def load_deliveries(spark: SparkSession, lines: DataFrame, store: ParquetStore) -> DataFrame:
    """Judge every delivered line; write accepted lines typed (a table ``delivered_<kind>`` per
    file kind) and rejected lines with their text and reason to ``quarantine``.

    Returns (file_name, line_no, accepted, reason).
    """
    judged = csv_lines.judge(csv_lines.split_lines(lines)).checkpoint(eager=True)
    for kind in schemas.FILE_KINDS:
        store.write(f"delivered_{kind}", csv_lines.accepted_rows(judged, kind))
    store.write("quarantine", csv_lines.quarantine_rows(judged))
    return judged.select("file_name", "line_no", "accepted", "reason")


def merge_delivery(base: DataFrame, batch: DataFrame, kind: str = "booking") -> DataFrame:
    """Merge a typed batch of delivered rows into a cleaned export by the export's key.

    Within the batch the latest created_at wins (ties to the highest file_name,
    line_no). A batch row replaces the base row of its key unless its created_at
    is null or earlier than the base row's. One full outer join on the key.
    """
    keys = {"booking": cleaning.BOOKING_KEYS, "company": cleaning.COMPANY_KEYS, "users": cleaning.USER_KEYS}[kind]
    cols = schemas.FILE_KINDS[kind].fieldNames()
    best = cleaning.dedup(
        batch,
        keys,
        [F.col("created_at").desc_nulls_last(), F.col("file_name").desc_nulls_last(), F.col("line_no").desc_nulls_last()],
    ).select(*cols)
    b = base.select(*cols).alias("b")
    n = best.alias("n")
    joined = b.join(n, [F.col(f"b.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys], "full_outer")
    take_new = F.col(f"n.{keys[0]}").isNotNull() & (
        F.col(f"b.{keys[0]}").isNull()
        | (F.col("n.created_at").isNotNull() & (F.col("b.created_at").isNull() | (F.col("n.created_at") >= F.col("b.created_at"))))
    )
    return joined.select(*[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in cols])


def upsert_booking_batch(spark: SparkSession, base: DataFrame, lines: DataFrame, store: ParquetStore,
                         table: str = "booking_clean") -> DataFrame:
    """Merge accepted booking.csv lines into the cleaned bookings and commit the result as the
    table's new version (quarantined lines stay out). Returns the table read back."""
    judged = csv_lines.judge(csv_lines.split_lines(lines))
    store.write("quarantine", csv_lines.quarantine_rows(judged))
    batch = csv_lines.accepted_rows(judged, "booking")
    store.write(table, merge_delivery(base, batch))
    return store.read(table)


def incremental_star_load(spark: SparkSession, exports: dict[str, DataFrame], lines: DataFrame, store: ParquetStore) -> DataFrame:
    """Merge one delivery into the cleaned ``exports`` and bring the stored star up to date.

    Stores the merged exports as ``<kind>_clean``, rejected lines as ``quarantine`` and the new star.
    Returns (table_name, row_count, added_rows, removed_rows) per star table, against the star of
    ``exports`` alone; a changed row counts as added and as removed.
    """
    exports = exports | {"booking": exports["booking"].checkpoint(eager=True)}
    write_star(store, star_of_clean(spark, exports["booking"], exports["company"], exports["users"]))
    before = {name: store.read("star", name) for name in STAR_TABLES}
    judged = csv_lines.judge(csv_lines.split_lines(lines)).checkpoint(eager=True)
    store.write("quarantine", csv_lines.quarantine_rows(judged))
    for kind in schemas.FILE_KINDS:
        store.write(f"{kind}_clean", merge_delivery(exports[kind], csv_lines.accepted_rows(judged, kind), kind))
    # A merge leaves one row per key, so the merged bookings need no second cleaning.
    booking = cleaning.drop_null_keys(store.read("booking_clean"), cleaning.BOOKING_KEYS)
    company, users = cleaning.clean_company(store.read("company_clean")), cleaning.clean_users(store.read("users_clean"))
    write_star(store, star_of_clean(spark, booking, company, users))
    changes = [
        checks.reconcile(store.read("star", name), before[name]).select(
            F.lit(name).alias("table_name"), F.col("expected_rows").alias("row_count"),
            F.col("missing_rows").alias("added_rows"), F.col("extra_rows").alias("removed_rows"),
        )
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, changes)


def reconcile_star(store: ParquetStore, expected: dict[str, DataFrame]) -> DataFrame:
    """One reconcile row per stored star table against the rows its definition gives.

    Columns: table_name, expected_rows, actual_rows, missing_rows, extra_rows, columns_match.
    """
    out = None
    for name in STAR_TABLES:
        r = checks.reconcile(expected[name], store.read("star", name)).select(F.lit(name).alias("table_name"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def nightly_booking_run(spark: SparkSession, data_dir: str, store: ParquetStore) -> DataFrame:
    """Profile, load the star, write three reports and reconcile every star table.

    Raises ``RuntimeError`` when any step fails or any reconcile row is off, so a
    scheduler sees a failed run; otherwise returns the reconcile rows.
    """
    for name, df in profile_exports(spark, data_dir).items():
        store.write(f"profile_{name}", df)
    booking = tables.read_booking(spark, data_dir)
    company = tables.read_company(spark, data_dir)
    users = tables.read_users(spark, data_dir)
    star_tables = define_star(spark, booking, company, users)
    write_star(store, star_tables)
    fact = store.read("star", "fact_booking")
    calendar = store.read("star", "dim_date")
    first = reports.first_booking(fact)
    store.write("report_headcount_daily", reports.headcount(fact, calendar, months=6))
    store.write("report_slow_first_booking",
                reports.slow_first_booking(first, store.read("star", "dim_user"), store.read("star", "dim_company"), 30))
    store.write("report_rolling_7d_bookings",
                reports.rolling_bookings(fact, calendar, "2023-03-01", "2023-03-31", 7))
    expected = define_star(spark, booking, company, users)
    result = reconcile_star(store, expected).checkpoint(eager=True)
    bad = result.where((F.col("missing_rows") != 0) | (F.col("extra_rows") != 0) | ~F.col("columns_match"))
    if bad.limit(1).count() > 0:
        raise RuntimeError("nightly booking run: stored tables do not reconcile: " + str(bad.limit(6).collect()))
    return result
