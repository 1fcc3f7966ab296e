"""A star in which every organisation has one company id.

Company ids that share a name, written alike but for case and blanks, are one organisation. All its
users and bookings count under the smallest of its ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.identity import identity_groups
from seatwise.plans.pipeline import define_star
from seatwise.sources.store import ParquetStore


def with_kept_ids(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` with each company_id that ``kept`` lists replaced by its kept_id; others and nulls stay."""
    found = rows.alias("r").join(kept.alias("k"), F.col("r.company_id") == F.col("k.company_id"), "left")
    return found.select(*(F.coalesce("k.kept_id", "r.company_id").alias(c) if c == "company_id" else F.col(f"r.{c}") for c in rows.columns))


def merge_companies(booking: DataFrame, company_clean: DataFrame, users_clean: DataFrame, store: ParquetStore) -> DataFrame:
    """(company_id, merged_ids, users, bookings) per organisation, after storing the merged star.

    The six star tables and ``company_ids`` (company_id, kept_id) are stored together as one version of
    ``merged_star``. Merging already merged companies changes nothing.
    """
    kept = identity_groups(company_clean).select("company_id", F.col("group_id").alias("kept_id")).checkpoint()
    star = define_star(store.spark, booking, with_kept_ids(company_clean, kept), with_kept_ids(users_clean, kept))
    store.write_together("merged_star", star | {"company_ids": kept})
    number = lambda table, name: store.read("merged_star", table).groupBy("company_id").agg(F.count("*").alias(name))
    merged = store.read("merged_star", "company_ids").groupBy(F.col("kept_id").alias("company_id")).agg(F.count("*").alias("merged_ids"))
    counted = merged.join(number("dim_user", "users"), "company_id", "left").join(number("fact_booking", "bookings"), "company_id", "left")
    return counted.na.fill(0, ["users", "bookings"]).select("company_id", "merged_ids", "users", "bookings")
