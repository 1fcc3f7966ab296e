"""Dealing rows over tasks, so that what one task holds in memory stays small however many rows there are."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are counted together before they are dealt.
STRETCH = 1_000_000


def deal_evenly(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` over all shuffle partitions of the session.

    Adaptive execution merges partitions by their compressed size. Short rows of ids and dates shrink so much that
    a merged partition holds millions, which each sort and aggregate after it keeps in memory again. A sort or
    aggregate by the same columns then runs where the rows arrive, and not before in the tasks that read them,
    where it would hold a whole stretch of a file without making it smaller.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def count_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """(``columns``, count): how many rows hold each combination of values; nulls count as a value.

    Rows are counted in stretches of about ``STRETCH`` first, then dealt by value and added up where they arrive. So
    a value that most rows share reaches its task as a few counts, and columns that hardly repeat don't fill the
    memory of the tasks that read them. Arrays, maps and structs can't be counted.
    """
    names, stretch = [f"v{i}" for i in range(len(columns))], STRETCH

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(held).group_by(names, use_threads=False).aggregate([([], "count_all")])
        yield from found.select([*names, "count_all"]).rename_columns([*names, "n"]).to_batches(max_chunksize=10_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= stretch:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    values = rows.select(*(F.col(c).alias(v) for c, v in zip(columns, names, strict=True)))
    counts = values.mapInArrow(count, values.withColumn("n", F.lit(0).cast("long")).schema)
    totals = deal_evenly(counts, *names).groupBy(*names).agg(F.sum("n").alias("count"))
    return totals.select(*(F.col(v).alias(c) for c, v in zip(columns, names, strict=True)), "count")
