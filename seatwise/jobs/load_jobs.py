"""Jobs that write: the star load, the nightly run, exports, merges, JDBC and SQL views.

They write below the session's shared checkpoint folder (see ``seatwise.session``).
"""

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import inputs
from seatwise.operators import checks
from seatwise.plans import clustering, deliveries, merged_companies, pipeline
from seatwise.plans import sql_reports as sql_statements
from seatwise.session import job_dir
from seatwise.sources import jdbc, tables
from seatwise.sources.store import ParquetStore


def star_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, job_dir(spark, "star"))


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six star tables into the store; (table_name, row_count) read back."""
    return pipeline.load_star_schema(spark, data_dir, star_store(spark))


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, then compare the stored fact with the fact the exports define."""
    store = star_store(spark)
    pipeline.load_star_schema(spark, data_dir, store)
    expected = inputs.star_from_dir(spark, data_dir).fact_booking
    return checks.reconcile(expected, store.read("star", "fact_booking"))


def nightly_booking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, load, report and reconcile; raises when anything is off."""
    return pipeline.nightly_booking_run(spark, data_dir, ParquetStore(spark, job_dir(spark, "nightly")))


def star_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact written partitioned by booking month; rows per partition read back."""
    fact = inputs.star_from_dir(spark, data_dir).fact_booking
    return pipeline.export_fact_by_month(fact, ParquetStore(spark, job_dir(spark, "export")))


def clustered_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact written in files that filters on company or date can skip; each file's rows and value ranges."""
    fact = inputs.star_from_dir(spark, data_dir).fact_booking
    return clustering.export_clustered_fact(fact, ParquetStore(spark, job_dir(spark, "export")))


def upsert_booking_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered booking lines into the cleaned bookings; the merged table read back."""
    store = ParquetStore(spark, job_dir(spark, "bookings"))
    base = inputs.clean_booking(spark, data_dir)
    return pipeline.upsert_booking_batch(spark, base, tables.read_upload_lines(spark, data_dir), store)


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery whole, or hold it whole if too many of its lines are wrong; one row per file."""
    company, users = inputs.clean_company(spark, data_dir), inputs.clean_users(spark, data_dir)
    return deliveries.gate_deliveries(tables.read_upload_lines(spark, data_dir), company, users, ParquetStore(spark, job_dir(spark, "gate")))


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered lines into the cleaned exports and update the star; rows added and removed per table."""
    exports = {"booking": inputs.clean_booking(spark, data_dir), "company": inputs.clean_company(spark, data_dir), "users": inputs.clean_users(spark, data_dir)}
    store = ParquetStore(spark, job_dir(spark, "incremental"))
    return pipeline.incremental_star_load(spark, exports, tables.read_upload_lines(spark, data_dir), store)


def merge_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star with one company id per organisation; users and bookings of each."""
    booking, company, users = tables.read_booking(spark, data_dir), inputs.clean_company(spark, data_dir), inputs.clean_users(spark, data_dir)
    return merged_companies.merge_companies(booking, company, users, ParquetStore(spark, job_dir(spark, "merged")))


def jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace database table company_clean with the cleaned companies and read it back."""
    store = jdbc.JdbcStore.from_env()
    df = inputs.clean_company(spark, data_dir)
    jdbc.write_table(df, store, "company_clean")
    return jdbc.align(jdbc.read_table(spark, store, "company_clean"), df)


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned users to table users_clean, then read it over parallel connections split on rn."""
    store = jdbc.JdbcStore.from_env()
    df = inputs.clean_users(spark, data_dir)
    jdbc.write_table(df, store, "users_clean")
    return jdbc.align(jdbc.read_table(spark, store, "users_clean", partition_column="rn", num_partitions=4), df)


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six star tables as SQL views and answer the first-booking question in SQL.

    The views stay for further statements; the cleaned bookings behind them go once they are dropped or replaced.
    """
    sql_reports_views(spark, data_dir)
    return sql_statements.slow_first_booking(spark, days=30)


def sql_reports_views(spark: SparkSession, data_dir: str) -> None:
    sql_statements.register_views(inputs.star_from_dir(spark, data_dir).tables())
