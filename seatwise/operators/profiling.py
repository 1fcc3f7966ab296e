"""Profiling of raw exports: null counts, repeated keys, category values, type checks.

Each profile is one aggregation pass with one shuffle; results are DataFrames, never
printed or collected. Values that may hardly repeat are counted with ``count_rows``, so
that no task holds all those of a file.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions import read_bigint, read_timestamp
from seatwise.operators.dealing import count_rows


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for each column, the number of rows where it is null (repeats count)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in two or more rows, with ``count``; nulls group together."""
    return count_rows(df, *keys).where(F.col("count") > 1)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value): each column's distinct values as stored, null included."""
    parts = [df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct() for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, row_count, null_count, distinct_count) for every column.

    Distinct counts are exact and compare values as stored. Each column is grouped by itself: a
    pass reads one column, and repeated values shrink before the shuffle.
    """
    def profile(name: str) -> DataFrame:
        values = count_rows(df, name).toDF("value", "n")
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_count")

    return reduce(DataFrame.union, map(profile, df.columns))


def schema_report(raw: DataFrame, declared: T.StructType) -> DataFrame:
    """Check text fields against declared types.

    One row per declared column: (column_name, declared_type, non_null_count,
    invalid_count), where invalid means present but not readable as the type.
    """
    aggs, names = [], []
    for f in declared.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.LongType):
            bad = c.isNotNull() & read_bigint(c).isNull()
        elif isinstance(f.dataType, T.TimestampType):
            bad = c.isNotNull() & read_timestamp(c).isNull()
        else:
            bad = F.lit(False)
        aggs += [F.count(c).alias(f"n_{f.name}"), F.count_if(bad).alias(f"i_{f.name}")]
        names.append((f.name, f.dataType.simpleString()))
    wide = raw.agg(*aggs)
    entries = ", ".join(f"'{n}', '{t}', `n_{n}`, `i_{n}`" for n, t in names)
    return wide.select(
        F.expr(f"stack({len(names)}, {entries}) AS (column_name, declared_type, non_null_count, invalid_count)")
    ).select("column_name", "declared_type", F.col("non_null_count").cast("bigint"), F.col("invalid_count").cast("bigint"))
