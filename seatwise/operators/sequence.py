"""Ordered running counts per group, split so that no group has to fit in one task.

A running sum "per user ordered by time" is normally a window partitioned by the
user, which sends all of a user's rows to one task; one account holding a third of
all rows would then stall the job. Here rows are also split into buckets of the
order (e.g. clock hours). The running sum inside a bucket is a window over
(group, bucket); the sum of all earlier buckets comes from a bucket-level
aggregate (one row per group and bucket, so a short per-group window) joined back.
The result equals the plain per-group window exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
    values: Sequence[str],
    next_value: str | None = None,
    next_where: Column | None = None,
) -> DataFrame:
    """Add ``<v>_before`` for each column in ``values``: the sum of ``v`` over the group's rows
    strictly before each row in the order (bucket, *order).

    With ``next_value``, also add ``next_<next_value>``: the value of the next row in
    that order satisfying ``next_where`` (null when none). Both come from the same
    bucket-level aggregate and the same two windows, joined once.

    Rows must be totally ordered within a group by (bucket, *order) for the
    result to be deterministic. The bucket must not decrease along the order.
    """
    gb = [*group, bucket]
    bucket_aggs = [F.sum(v).alias(f"_b_{v}") for v in values]
    cand = None
    if next_value is not None:
        cand = F.when(next_where, F.col(next_value))
        bucket_aggs.append(F.min(cand).alias("_b_first"))
    per_bucket = df.groupBy(*gb).agg(*bucket_aggs)
    by_bucket = Window.partitionBy(*group).orderBy(bucket)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    bucket_cols = [F.coalesce(F.sum(f"_b_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    if next_value is not None:
        later = by_bucket.rowsBetween(1, Window.unboundedFollowing)
        bucket_cols.append(F.first("_b_first", ignorenulls=True).over(later).alias("_next_bucket"))
    offsets = per_bucket.select(*gb, *bucket_cols)
    inside = Window.partitionBy(*gb).orderBy(*order)
    local_cols = [
        F.coalesce(F.sum(v).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_l_{v}") for v in values
    ]
    if next_value is not None:
        local_cols.append(F.first(cand, ignorenulls=True).over(inside.rowsBetween(1, Window.unboundedFollowing)).alias("_next_local"))
    local = df.select("*", *local_cols)
    out_cols = [(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{v}_before") for v in values]
    if next_value is not None:
        out_cols.append(F.coalesce("_next_local", "_next_bucket").alias(f"next_{next_value}"))
    return local.join(offsets, gb, "inner").select(*df.columns, *out_cols)
