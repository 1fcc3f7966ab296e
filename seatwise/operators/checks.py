"""Referential and consistency checks, and reconciliation of a stored table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.dealing import deal_evenly


def orphan_bookings(booking_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Cleaned bookings whose user_id matches no cleaned user: the rows the fact loses."""
    return booking_clean.join(users_clean.select(F.col("rn").alias("user_id")), "user_id", "left_anti").select(
        *booking_clean.columns
    )


def users_unknown_company(users_clean: DataFrame, company_clean: DataFrame) -> DataFrame:
    """Cleaned users whose company_id is null or names no cleaned company (any status or name)."""
    ids = company_clean.select("company_id").distinct()
    return users_clean.join(ids, "company_id", "left_anti").select(*users_clean.columns)


def shared_booking_ids(booking_pairs: DataFrame) -> DataFrame:
    """Booking ids held by two or more users: (booking_id, user_count, user_ids ascending)."""
    return (
        booking_pairs.groupBy("booking_id")
        .agg(F.count_distinct("user_id").alias("user_count"), F.array_sort(F.collect_set("user_id")).alias("user_ids"))
        .where(F.col("user_count") >= 2)
    )


def company_name_history(company_clean: DataFrame) -> DataFrame:
    """Company ids under two or more distinct non-null names: (company_id, name_count, names)."""
    return (
        company_clean.where(F.col("company_name").isNotNull())
        .groupBy("company_id")
        .agg(F.count_distinct("company_name").alias("name_count"), F.array_sort(F.collect_set("company_name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two tables as multisets in one pass.

    One row: (expected_rows, actual_rows, missing_rows, extra_rows, columns_match).
    Both sides are tagged, dealt by all columns and grouped where they arrive (one
    shuffle): few rows repeat within a side, so counting them before the shuffle would
    hold whole files in memory. Missing and extra count with multiplicity.
    Null values compare equal, as in ``exceptAll``.
    """
    columns_match = [(f.name.lower(), f.dataType) for f in expected.schema.fields] == [
        (f.name.lower(), f.dataType) for f in actual.schema.fields
    ]
    cols = expected.columns
    if columns_match:
        act = actual.toDF(*cols)
    else:
        common = [c for c in cols if c.lower() in {a.lower() for a in actual.columns}]
        cols = common
        act = actual.select(*common)
    exp = expected.select(*cols)
    tagged = exp.withColumn("_side", F.lit(1)).unionByName(act.withColumn("_side", F.lit(-1)))
    per_row = deal_evenly(tagged, *[f"`{c}`" for c in cols]).groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count_if(F.col("_side") == 1).alias("e"), F.count_if(F.col("_side") == -1).alias("a")
    )
    return per_row.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    ).withColumn("columns_match", F.lit(columns_match))


def reference_check(rule: str, df: DataFrame, column: str, target: DataFrame, key: str) -> DataFrame:
    """(rule, checked_rows, violations): rows of ``df`` whose ``column`` is null or no ``key`` of ``target``.

    Rows are counted by value first, so a value that many rows share meets the target once.
    """
    values = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    known = target.select(F.col(key).alias("known")).distinct()
    return _violations(rule, values.join(known, F.col("value") == F.col("known"), "left"), F.col("known").isNull())


def _violations(rule: str, counted: DataFrame, broken) -> DataFrame:
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return counted.agg(total("n").alias("checked_rows"), total(F.when(broken, F.col("n"))).alias("violations")).select(
        F.lit(rule).alias("rule"), "checked_rows", "violations"
    )


def star_integrity(star: dict[str, DataFrame]) -> DataFrame:
    """Which rows of the star its joins lose or multiply: one (rule, checked_rows, violations) row per rule."""
    fact, users, company = star["fact_booking"], star["dim_user"], star["dim_company"]
    rules = [
        reference_check("fact_user", fact, "user_id", users, "userID"),
        reference_check("fact_company", fact, "company_id", company, "company_id"),
        reference_check("fact_checkingstatus", fact, "checkingstatus_id", star["dim_checkingstatus"], "checkingstatus_ID"),
        reference_check("fact_date", fact, "created_date", star["dim_date"], "date"),
        reference_check("user_company", users, "company_id", company, "company_id"),
        _violations("company_once", company.groupBy("company_id").agg(F.count("*").alias("n")), F.col("n") > 1),
    ]
    return reduce(DataFrame.unionByName, rules)
