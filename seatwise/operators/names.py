"""Pairs of names that may be misspellings of each other.

Two names are similar if they share enough pieces of three characters. Names are dealt over blocks, and each
pair of blocks is compared in a task of its own, which looks up in which names of the other block a piece
occurs. What a task holds depends on the size of a block, not on how many names share a piece.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions import normalize_name

#: Names in a block, about.
BLOCK_NAMES = 4000
#: Pairs that a task collects before it passes them on, about.
PAIRS_AT_ONCE = 10_000


def pieces(name: str, size: int = 3) -> set[str]:
    """The different strings of ``size`` characters in a name with a blank at each end; none if it is empty."""
    padded = f" {name} "
    return {padded[i : i + size] for i in range(len(padded) - size + 1)} if name else set()


def _compare_blocks(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        one, other = rows[rows["block"] == rows["low"]], rows[rows["block"] == rows["high"]]
        within = rows["low"][0] == rows["high"][0]
        names, ids = other["name"].to_numpy(), other["id"].to_numpy()
        holders, sizes = defaultdict(list), np.zeros(len(names), dtype=int)
        for i, name in enumerate(names):
            sizes[i] = len(own := pieces(name))
            for piece in own:
                holders[piece].append(i)
        holders = {piece: np.array(at) for piece, at in holders.items()}

        found, pairs = [], 0
        for i, (name, id_) in enumerate(zip(one["name"], one["id"])):
            own = pieces(name)
            met = [holders[piece] for piece in own if piece in holders]
            if not met:
                continue
            shared = np.bincount(np.concatenate(met), minlength=len(names))
            if within:
                shared[: i + 1] = 0  # each pair once
            either = len(own) + sizes - shared
            alike = np.flatnonzero((shared > 0) & (100 * shared >= percent * either))
            if len(alike):
                swap = names[alike] < name
                found.append(pd.DataFrame({
                    "name_a": np.where(swap, names[alike], name), "name_b": np.where(swap, name, names[alike]),
                    "id_a": np.where(swap, ids[alike], id_), "id_b": np.where(swap, id_, ids[alike]),
                    "similarity": shared[alike] / either[alike],
                }))
                pairs += len(alike)
            if pairs >= PAIRS_AT_ONCE:
                yield pd.concat(found)
                found, pairs = [], 0
        if found:
            yield pd.concat(found)

    return compare


def _similar(named: DataFrame, percent: int, block_names: int) -> DataFrame:
    """(name_a, name_b, id_a, id_b, similarity) for the similar ones among different names, given as (name, id)."""
    named = named.where("name != ''").checkpoint()
    blocks = max(1, -(-named.count() // block_names))
    block, other = F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = named.select("name", "id", block, other).select("name", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    # Without a number, small partitions would be merged, though comparing their names takes long.
    dealt = dealt.repartition(min(blocks * (blocks + 1) // 2, 10_000), "low", "high")
    return dealt.groupBy("low", "high").applyInPandas(_compare_blocks(percent), "name_a string, name_b string, id_a long, id_b long, similarity double")


def similar_names(names: DataFrame, percent: int = 50, block_names: int = BLOCK_NAMES) -> DataFrame:
    """(name_a, name_b, similarity) for each pair of different ``name`` values that share ``percent`` hundredths of their pieces.

    The similarity is the number of shared pieces by that of all pieces of the two; ``name_a`` is the
    smaller name by code point. An empty name has no pieces and no pair.
    """
    return _similar(names.select("name", F.lit(0).alias("id")).distinct(), percent, block_names).select("name_a", "name_b", "similarity")


def misspelled_companies(company_clean: DataFrame, percent: int = 50) -> DataFrame:
    """Similar company names with the smallest id of each: (name_a, name_b, company_id_a, company_id_b, similarity)."""
    named = company_clean.where("company_name is not null").select("company_id", normalize_name("company_name").alias("name"))
    found = _similar(named.groupBy("name").agg(F.min("company_id").alias("id")), percent, BLOCK_NAMES)
    return found.select("name_a", "name_b", F.col("id_a").alias("company_id_a"), F.col("id_b").alias("company_id_b"), "similarity")
