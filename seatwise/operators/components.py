"""Connected components of a link table by alternating large-star and small-star steps.

Each step points the neighbours of a node at the smallest node it knows; links thus turn into stars
around the smallest member of each component. Rounds grow with the logarithm of the longest chain,
not with its length. A step is one aggregation with map-side combining and one join that adaptive
execution splits where a node has very many links. Each round is a reliable checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Neighbours (all larger ones, or else all) of each node ``u``, linked to the smallest of them and ``u``."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(least, "u").where(F.col("v") > F.col("u") if larger_only else F.col("v") != F.col("m"))
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (out if larger_only else out.union(least.toDF("u", "v"))).where("u != v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of a link; component is the smallest node reachable.

    Links have no direction; those with a null end are ignored, and a node linked only to itself is left out.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        now = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
        if now == before or now[0] == 0:
            break
        before = now
        both = pairs.union(pairs.select("v", "u"))
        pairs = _star(_star(both, larger_only=True), larger_only=False).checkpoint()
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
