"""Company identity: ids linked through shared (normalised) names, as connected groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions import normalize_name
from seatwise.operators.components import connected_components


def identity_groups(company_clean: DataFrame) -> DataFrame:
    """(company_id, group_id, group_size): group_id is the smallest id of the group.

    Each name links its ids to the smallest of them, so a name that very many ids share adds one
    link per id. Chains of names of any length resolve.
    """
    ids = company_clean.select("company_id").distinct()
    named = (
        company_clean.where(F.col("company_name").isNotNull())
        .select("company_id", normalize_name(F.col("company_name")).alias("form"))
        .distinct()
        .checkpoint(eager=True)
    )
    links = named.join(named.groupBy("form").agg(F.min("company_id").alias("first")), "form").select("company_id", "first")
    found = connected_components(links, "company_id", "first").toDF("company_id", "group_id")
    labels = ids.join(found, "company_id", "left").withColumn("group_id", F.coalesce("group_id", "company_id"))
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("company_id", "group_id", "group_size")
