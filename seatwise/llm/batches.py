"""Running a Python function over the texts of a DataFrame, one bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows handled together inside a task: bounds the memory that texts and results take.
SLICE_ROWS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept out of training so that a model can be measured."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each action that is defined and run inside, once its result is stored."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def append_columns(df: DataFrame, text_col: str, schema: str, compute: Callable[[], Callable]) -> DataFrame:
    """``df`` with the columns of ``schema`` (DDL) computed from its texts.

    ``compute()`` runs once per task and returns a function from a list of texts (None for null) to
    one list of values per new column. A column of ``df`` that has a new column's name is replaced.
    """
    new = T.StructType.fromDDL(schema)
    df = df.drop(*(name for name in df.columns if name.lower() in {f.name.lower() for f in new} and name != text_col))
    index = df.columns.index(text_col)
    types = [arrow_type(f.dataType) for f in new]
    names = df.columns + new.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = compute()
        for part in slices(batches):
            made = step(part.column(index).to_pylist())
            columns = [pa.array(values, kind) for values, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=names)

    return df.mapInArrow(run, T.StructType(df.schema.fields + new.fields))
