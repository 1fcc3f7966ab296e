"""Tables that micro-batches keep current: one row per key, readable at any time.

Rows lie in hash buckets. A batch writes the buckets that it touches anew, into folders of its own, and
then commits a list that names the batch that wrote each bucket last. Readers follow the newest list, so
all tables of a stream change together, and a batch costs as much as the buckets it touches. A stop at
any point leaves the last committed list in force; a replayed batch finds its finished folders and goes on.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.sources.store import write_once

Snapshot = dict[int, int]


class CurrentTables:
    """``buckets`` must stay the same for a folder; one stream at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def _batches(self, name: str) -> list[int]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))

    def snapshot(self, before: int | None = None) -> Snapshot:
        """Which batch wrote each bucket last, as of the newest commit (``before`` a batch, if given)."""
        done = [b for b in self._batches("commits") if before is None or b < before]
        if not done:
            return {}
        rows = self.spark.read.schema("bucket int, written_by long").parquet(self._folder("commits", done[-1]))
        return {row["bucket"]: row["written_by"] for row in rows.collect()}

    def read(self, name: str, schema: str, snapshot: Snapshot | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows of a table with columns ``schema`` (DDL), of some ``buckets`` or of all."""
        snapshot = self.snapshot() if snapshot is None else snapshot
        wanted = {b: snapshot[b] for b in (snapshot if buckets is None else buckets) if b in snapshot}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_id long, bucket int").option("basePath", f"{self.root}/{name}")
        rows = rows.parquet(*(self._folder(name, b) for b in sorted(set(wanted.values()))))
        written_by = F.create_map(*(F.lit(x) for pair in wanted.items() for x in pair))
        return rows.where(F.col("batch_id") == F.try_element_at(written_by, F.col("bucket"))).drop("batch_id", "bucket")

    def write(self, name: str, rows: DataFrame, key: str, batch_id: int) -> None:
        """Store all rows of the touched buckets; a bucket's rows are found by ``key``."""
        rows = rows.withColumn("bucket", self.bucket(F.col(key))).hint("rebalance", "bucket")  # few files, and a large bucket has several
        write_once(rows, self._folder(name, batch_id), partition_by=["bucket"])

    def commit(self, snapshot: Snapshot, batch_id: int) -> None:
        rows = self.spark.createDataFrame(list(snapshot.items()), "bucket int, written_by long")
        write_once(rows.coalesce(1), self._folder("commits", batch_id))

    def superseded(self, name: str) -> list[str]:
        """Folders of a table that the newest snapshot no longer reads; a clean-up may remove them."""
        used = self.snapshot()
        return [self._folder(name, b) for b in self._batches(name) if used and b < max(used.values()) and b not in used.values()]
