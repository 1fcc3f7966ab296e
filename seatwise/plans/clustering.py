"""Files laid out so that filters on company, on date, or on both skip most of them.

Companies are split into ranges with similar numbers of bookings. One order runs through the ranges, forward
in time through the first, back through the second, and so on; files are equal stretches of that order. Each
holds few companies and few days, also where it reaches from one range into the next.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.sources.store import ParquetStore


def in_clustered_files(fact: DataFrame, rows_per_file: int = 5_000_000, least_files: int = 32) -> DataFrame:
    """``fact`` in partitions that each cover a small range of companies and days.

    Rows without a company come first, those without a date before all days. Equal companies and days are
    split where they exceed a file, so a company with a large share of all bookings gets many files.
    """
    rows = fact.count()
    files = max(least_files, math.ceil(rows / rows_per_file))
    ranges = math.isqrt(files)
    shares = [k / ranges for k in range(1, ranges)]
    ends = fact.agg(F.percentile_approx("company_id", shares, 100 * ranges)).first()[0] or []
    band = sum((F.coalesce(F.col("company_id") > end, F.lit(False)).cast("int") for end in sorted(set(ends))), F.lit(0))
    day = F.coalesce(F.unix_date("created_date"), F.lit(-(2**31)).cast("long"))
    order = [band, F.when(band % 2 == 0, day).otherwise(-day), F.xxhash64(*fact.columns)]
    return fact.repartitionByRange(files, *order).sortWithinPartitions("company_id", "created_date")


def export_clustered_fact(fact: DataFrame, store: ParquetStore, name: str = "fact_booking_clustered") -> DataFrame:
    """Write the fact in clustered files as the new version of ``name``; rows and value ranges per file, read back."""
    fact = fact.checkpoint()  # counted, measured and written
    path = store.write(name, in_clustered_files(fact))
    back = store.spark.read.schema(fact.schema).parquet(path)
    return back.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.min("company_id").alias("min_company_id"), F.max("company_id").alias("max_company_id"),
        F.min("created_date").alias("min_created_date"), F.max("created_date").alias("max_created_date"),
    )
