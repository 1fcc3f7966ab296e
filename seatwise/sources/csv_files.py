"""Reading real CSV files with a header: all text, or bound to a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, check_header: bool = False) -> DataFrame:
    """Read headered CSV files.

    Without ``schema`` every column is text, named by the header. With ``schema``
    columns bind by position in permissive mode: a malformed, overflowing, empty
    or missing field becomes null and its row stays; extra fields are ignored.
    ``check_header=True`` instead fails when the header names differ from the
    schema. A doubled quote inside a quoted field stands for one quote.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if schema is None:
        return reader.csv(path)
    return reader.schema(schema).option("enforceSchema", not check_header).csv(path)
