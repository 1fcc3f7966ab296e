"""The star schema in Spark SQL: views under the table names, reports as parameterised statements.

Statements live beside this module as ``statements/<report>.sql`` and use named
parameter markers (``:as_of``, ``:days`` ...), bound with ``spark.sql(text, args=...)``.
"""

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

STATEMENTS = ("headcount_daily", "slow_first_booking", "rolling_7d_bookings")


def statement(name: str) -> str:
    return resources.files(__package__).joinpath("statements", f"{name}.sql").read_text()


def register_views(star_tables: dict[str, DataFrame]) -> None:
    """Register each star table as a temporary view under its own name."""
    for name, df in star_tables.items():
        df.createOrReplaceTempView(name)


def run(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run a report statement over the registered views with its parameters bound."""
    return spark.sql(statement(name), args=params)


def headcount_daily(spark: SparkSession, as_of=dt.date(2023, 5, 31), months: int = 6) -> DataFrame:
    return run(spark, "headcount_daily", as_of=as_of, months=months)


def slow_first_booking(spark: SparkSession, days: int = 30) -> DataFrame:
    return run(spark, "slow_first_booking", days=days)


def rolling_7d_bookings(spark: SparkSession, start=dt.date(2023, 3, 1), end=dt.date(2023, 3, 31)) -> DataFrame:
    return run(spark, "rolling_7d_bookings", start_date=start, end_date=end)
