"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths).
Longest pieces go first, each into the open sequence where the weighted norm of what stays free is
smallest among those where no capacity is exceeded.

Pieces of one length are interchangeable, so the plan is made from the number of pieces of each
length (at most ``max_tokens`` rows, whatever the size of the corpus) and places runs of equal pieces
into runs of equally filled sequences. Each piece then finds its place from its rank among the
pieces of its length, which tasks count locally and Spark turns into global ranks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.batches import slices
from seatwise.llm.token_ids import word_encoder
from seatwise.session import job_dir

_RANK_BITS = 42


@dataclass(frozen=True)
class Capacity:
    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    #: How much free tokens, documents and attention cost count when sequences are compared.
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Rows (length, first rank, pieces, first sequence, offset), ordered by length and rank.

    The i-th piece of a row goes to sequence ``first sequence + i`` at ``offset``.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    first, count, used = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3))
    placed, opened = [], 0
    for length, pieces in sorted(zip(lengths.tolist(), counts.tolist(), strict=True), reverse=True):
        need, rank = np.array([length, 1, length * length], float), 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while rank < pieces:
            free = full - used - need
            fits = (free >= 0).all(1)
            if fits.any():
                norm = np.where(fits, ((free / full) ** 2) @ weights, np.inf)
                at = int(norm.argmin())
                n = min(int(count[at]), pieces - rank)
                placed.append((length, rank, n, first[at], used[at, 0]))
                rank += n
                if n < count[at]:  # the rest of the run stays as it is
                    first, count, used = np.append(first, first[at] + n), np.append(count, count[at] - n), np.vstack([used, used[at]])
                    count[at] = n
                used[at] += need
            else:
                each = int((full // need).min())
                runs = [((pieces - rank) // each, each), (1, (pieces - rank) % each)]
                for sequences, slots in runs:
                    if sequences and slots:
                        for k in range(slots):
                            placed.append((length, rank, sequences, opened, k * length))
                            rank += sequences
                        first, count, used = np.append(first, opened), np.append(count, sequences), np.vstack([used, need * slots])
                        opened += sequences
        open_still = used[:, 0] < full[0]
        first, count, used = first[open_still], count[open_still], used[open_still]
    plan = np.array(placed, np.int64).reshape(-1, 5)
    return plan[np.lexsort((plan[:, 1], plan[:, 0]))]


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) and each piece's task and rank among the task's pieces of its length.

    A document is its ids and ``end_id``; only one longer than ``max_tokens`` is cut. A null text is empty.
    """
    key = docs.schema[id_col]
    end = np.array([end_id], "<u4").tobytes()
    names = [id_col, "piece", "start", "length", "ids_crc32", "task", "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = word_encoder(tokenizer_path), TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64)
        for part in slices(batches, 2048):  # larger slices meet more rare words twice
            rows, made = [], []
            for row, ids in enumerate(encode(part.column(1).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                    own = ids[start : start + 4 * max_tokens]
                    length = len(own) // 4
                    rows.append(row)
                    made.append((piece, start // 4, length, zlib.crc32(own), task, seen[length]))
                    seen[length] += 1
            columns = np.array(made, np.int64).reshape(-1, 6).T
            arrays = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = f"`{key.name}` {key.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task long, rank long"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: Capacity = Capacity(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces in a sequence follow each other without gaps from offset 0. Repeated rows are packed as
    often as they come; an empty table gives no rows; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    longest = int(min(capacity.tokens, capacity.attention**0.5))
    folder = f"{job_dir(spark, 'packing')}/{uuid.uuid4().hex}"
    cut_documents(docs, tokenizer_path, end_id, longest, id_col, text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    sizes = by_task.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    plan = plan_sequences(sizes["length"].to_numpy(np.int64), sizes["n"].to_numpy(np.int64), capacity)
    starts = (plan[:, 0] << _RANK_BITS) + plan[:, 1]
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(by_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["length", "task"])
    kept = [id_col, "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            wanted = (part.column("length").to_numpy() << _RANK_BITS) + part.column("__rank").to_numpy()
            at = np.searchsorted(starts, wanted, side="right") - 1
            sequence = plan[at, 3] + wanted - starts[at]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sequence), pa.array(plan[at, 4])], names=[*kept, "sequence_id", "offset"])

    rows = ranked.select(*kept, (F.col("earlier") + F.col("rank")).alias("__rank"))
    key = docs.schema[id_col]
    schema = f"`{key.name}` {key.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return rows.mapInArrow(place, schema)
