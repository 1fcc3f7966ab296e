"""Near-duplicate embeddings: random-hyperplane sign hashing, exact cosines, connected components.

A vector's signs against random hyperplanes give it one bucket in each of several tables; two vectors
at the wanted cosine share a bucket in at least one table with probability ``recall``. Exact copies
are reduced to one vector with a weight first. Within a bucket, blocks of vectors are compared by
matrix products; a large bucket becomes many pairs of blocks, so no task holds more than two blocks.
A pair that shares several buckets counts in the first only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.components import connected_components

#: Vectors in a block; a task compares two blocks at most.
BLOCK = 2048
#: Vectors expected in a bucket of unrelated vectors.
BUCKET = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), float)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def table_count(bits: int, cosine: float, recall: float) -> int:
    """Tables needed so that a pair at ``cosine`` meets in at least one with probability ``recall``."""
    meet = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _usable(vector: str) -> str:
    """SQL: finite components only, and not all of them zero."""
    return f"""{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists({vector}, x -> x != 0)"""


def link_similar_vectors(df: DataFrame, cosine: float = 0.9, recall: float = 0.999, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for each row: links are other vectors at ``cosine`` or more.

    Vectors that are null, zero or hold a null or non-finite component have no links; vectors of
    different lengths never link. ``component_id`` is the smallest id reachable over links.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.expr(_usable("vector")))
    copies = usable.groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("weight")).checkpoint()
    widths = {w: n for w, n in copies.groupBy(F.size("vector")).count().collect()}
    links = None
    for width, n in widths.items():
        found = _links(copies.where(F.size("vector") == width), width, n, cosine, recall)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = links.checkpoint()
    partners = links.groupBy("rep").agg(F.sum("partners").alias("partners"))
    groups = connected_components(links, "rep", "nearest").toDF("rep", "component")
    classes = copies.join(partners, "rep", "left").join(groups, "rep", "left").select(
        "vector", (F.coalesce("partners", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    out = rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _links(vectors: DataFrame, width: int, n: int, cosine: float, recall: float) -> DataFrame:
    """(rep, nearest, partners): per vector and comparison, the weight of its partners and a link to the smallest vector reachable in it."""
    bits = max(1, min(60, round(math.log2(max(2, n / BUCKET)))))
    tables = table_count(bits, cosine, recall)
    planes = np.random.default_rng(width).standard_normal((width, tables * bits))
    powers = 1 << np.arange(bits, dtype=np.int64)

    def codes_of(unit: np.ndarray) -> np.ndarray:
        signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
        return signs @ powers

    def hashed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 1024):
                own = part.iloc[at : at + 1024]
                codes = codes_of(_unit(own["vector"]))
                yield pd.DataFrame({"rep": np.repeat(own["rep"].to_numpy(), tables), "code": codes.ravel(), "slot": np.tile(np.arange(tables, dtype=np.int32), len(own))})

    spots = vectors.select("rep", "vector").mapInPandas(hashed, "rep long, code long, slot int")
    sizes = spots.groupBy("slot", "code").agg(F.count("*").alias("size")).where("size > 1")
    side = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = spots.join(sizes, ["slot", "code"]).withColumn("blocks", side).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    # Each block meets itself and every other block of its bucket once.
    met = placed.select("rep", "slot", "code", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("rep", "slot", "code", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        slot, same = int(part["slot"].iloc[0]), part["i"].iloc[0] == part["j"].iloc[0]
        unit = _unit(part["vector"])
        codes = codes_of(unit)[:, :slot]
        rep, weight, own = part["rep"].to_numpy(), part["weight"].to_numpy(), part["own"].to_numpy()
        label, total = np.arange(len(part)), np.zeros(len(part), np.int64)
        for row in range(len(part)):
            near = np.flatnonzero(unit @ unit[row] >= cosine)
            near = near[(near != row) if same else (own[near] != own[row])]
            near = near[~(codes[near] == codes[row]).any(1)]  # else counted in an earlier table
            if len(near):
                total[row] = weight[near].sum()
                met = np.unique(np.append(label[near], label[row]))
                if len(met) > 1:
                    label[np.isin(label, met)] = met[0]
        hit = np.flatnonzero(total)
        least = np.full(len(part), np.iinfo(np.int64).max)
        np.minimum.at(least, label, rep)
        return pd.DataFrame({"rep": rep[hit], "nearest": least[label[hit]], "partners": total[hit]})

    full = met.join(vectors, "rep")
    return full.groupBy("slot", "code", "i", "j").applyInPandas(compare, "rep long, nearest long, partners long")
