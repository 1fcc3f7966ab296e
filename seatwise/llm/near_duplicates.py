"""Near-duplicate documents: min-max hashing for candidates, exact similarity of full shingle sets, components.

Each hash of a document's shingles gives two signature values, its smallest and its largest, so that
half the hash evaluations fill a signature. Documents that agree on a band of four values are
candidates. Equal sets are reduced to their smallest id first, so exact copies cost one comparison.

Candidates meet in groups of bounded size, where full sets are compared. A band value that more
documents share than fit a group is dealt over several, each with the same smallest member; if that
does not connect it, its parts are compared pair by pair. Tasks return links that connect what they
found similar, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import slices
from seatwise.llm.shingles import mixed, shingle_set
from seatwise.operators.components import connected_components

HASHES, BAND = 32, 4
#: Documents whose sets are compared together.
GROUP = 256
_MULTIPLIERS = np.random.default_rng(17).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of the set under each hash, smallest ones first."""
    values = np.empty(2 * HASHES, np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        hashed = shingles * multiplier
        values[k], values[HASHES + k] = hashed.min(), hashed.max()
    return values


def bands(values: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    rows = values.reshape(-1, BAND)
    return mixed((rows * _MULTIPLIERS[:BAND]).sum(1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, key1, key2, bands): the keys name the set; bands are empty without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, keys, found = [], [], []
            for text in part.column(1).to_pylist():
                s = shingle_set(text, words)
                sizes.append(len(s))
                keys.append((s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)))
                found.append(bands(signature(s)) if len(s) else [])
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(found, pa.list_(pa.int64()))], names=["id", "n_shingles", "key1", "key2", "bands"])

    return docs.mapInArrow(run, "id long, n_shingles long, key1 long, key2 long, bands array<long>")


def _similar_within(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(rep, root): links of each group's documents to the smallest one that they connect to within the group."""
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("rep").sort_values("rep")
        sets = [shingle_set(t, words) for t in part["text"]]
        sizes = np.array([len(s) for s in sets])
        _, shingle, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)[shared[shingle] > 1]  # a shingle of one document meets none
        shingle = shingle[shared[shingle] > 1]
        label, mark = np.arange(len(sets)), np.zeros(len(shared), bool)
        for row in np.unique(owner):
            if (label == label[row]).all():
                continue
            own = shingle[owner == row]
            mark[own] = True
            both = np.bincount(owner[mark[shingle]], minlength=len(sets))
            mark[own] = False
            met = np.unique(label[100 * both >= percent * (sizes + sizes[row] - both)])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
        rep = part["rep"].to_numpy()
        linked = label != np.arange(len(sets))
        return pd.DataFrame({"rep": rep[linked], "root": rep[label[linked]]})

    return groups.join(texts, "rep").select("group", "rep", "text").groupBy("group").applyInPandas(compare, "rep long, root long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``; other columns are not read.

    Two documents are linked if their sets of ``words``-word shingles overlap in at least ``percent``
    hundredths of their union. A document with fewer words is one shingle; one without words is
    linked with nothing. ``component_id`` is the smallest id reachable over links; the document with
    that id is kept. Ids are integers; a row without an id stays by itself and is kept. Rows that
    repeat an id belong together.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(rows, words).checkpoint()
    sets = signed.where("id is not null and n_shingles > 0").groupBy("key1", "key2").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    members = sets.select("rep", F.explode("bands").alias("band"))
    # Band values that the same documents share are compared once.
    buckets = members.groupBy("band").agg(F.count("*").alias("size"), F.min("rep").alias("hub"), F.bit_xor(F.xxhash64("rep")).alias("who")).where("size > 1")
    buckets = buckets.groupBy("size", "hub", "who").agg(F.min("band").alias("band"))
    met = members.join(buckets, "band").select("band", "rep", "hub", "size").checkpoint()
    texts = rows.withColumnRenamed("id", "rep").join(met.select("rep").distinct(), "rep", "left_semi").checkpoint()

    n_groups = 1 + met.count() // (GROUP // 2)
    small = met.where(F.col("size") <= GROUP).select(F.concat_ws("-", F.lit("s"), F.pmod(F.xxhash64("band"), F.lit(n_groups))).alias("group"), "rep")
    large = met.where(F.col("size") > GROUP).withColumn("parts", F.ceil(F.col("size") / (GROUP // 2)).cast("int"))
    dealt = large.withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    name = lambda *parts: F.concat_ws("-", F.col("band"), *parts).alias("group")
    hubs = large.select("band", "hub", "parts").distinct().select("band", "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    groups = small.union(dealt.select(name("part"), "rep")).union(hubs.select(name("part"), "hub"))
    links = _similar_within(groups.distinct(), texts, words, percent).checkpoint()

    if large.limit(1).count():
        apart = dealt.where("rep != hub").join(links.withColumnRenamed("root", "hub"), ["rep", "hub"], "left_anti").select("band").distinct()
        other = dealt.join(apart, "band").select("band", "rep", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).where("part != other")
        pairs = other.select(name(F.least("part", "other"), F.greatest("part", "other")), "rep")
        links = links.union(_similar_within(pairs, texts, words, percent)).checkpoint()

    components = connected_components(links, "rep", "root").toDF("rep", "component")
    classes = sets.select("key1", "key2", "rep").join(components, "rep", "left").select("key1", "key2", F.coalesce("component", "rep").alias("component"))
    out = signed.drop("bands").join(classes, ["key1", "key2"], "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
