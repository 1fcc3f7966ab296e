"""Loading the three exports (and the raw deliveries) from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from seatwise import schemas

EXPORTS = ("booking", "company", "users")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_glob(data_dir: str, name: str) -> str:
    """A glob naming a table for the streaming file source, which accepts a single
    Parquet file only through a pattern (it lists the leaf files of what matches)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export with its declared column order; the scan prunes unused columns."""
    schema = schemas.FILE_KINDS[name]
    return spark.read.parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def read_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "booking")


def read_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "company")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "users")


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines: (file_name, line_no, line)."""
    return spark.read.parquet(table_path(data_dir, "upload_lines")).select("file_name", "line_no", "line")
