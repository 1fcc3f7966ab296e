"""A folder of Parquet tables where each write is a new version, committed atomically.

Layout: ``<root>/<table>/v<ns>-<token>/``. Spark's job commit writes ``_SUCCESS``
only when every task of the write has committed, so a version without it is an
interrupted write. Readers take the newest committed version: a stop part-way
through a write leaves the previous version in force, and a rerun simply commits
a newer one. Replacing a table means committing a newer version of it. The store
deletes nothing: ``superseded`` names the old versions that a clean-up may remove.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the folder ``path`` unless it exists; a replayed write changes nothing.

    Files are written to a hidden folder beside ``path``, which is renamed once it is complete. The
    file system must rename folders atomically, and one writer at a time may use ``path``.
    """
    jvm = df.sparkSession.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    attempt = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_attempts/{uuid.uuid4().hex}")
    df.write.parquet(attempt.toString(), partitionBy=partition_by)
    if not fs.rename(attempt, target):
        raise OSError(f"could not rename {attempt.toString()} to {path}")


class ParquetStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str) -> str:
        return f"{self.table_dir(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new committed version of table ``name``; returns its path."""
        path = self.new_version_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_together(self, name: str, tables: dict[str, DataFrame]) -> str:
        """Write several tables as one new version of ``name``: readers see all of them or none."""
        path = self.new_version_path(name)
        for table, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{path}/{table}")
        marker, fs = self._fs(f"{path}/_SUCCESS")
        fs.create(marker).close()
        return path

    def versions(self, name: str) -> list[str]:
        """Committed version paths of a table, oldest first."""
        p, fs = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.toString())
        return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])

    def superseded(self, name: str, keep: int = 7) -> list[str]:
        """Committed versions older than the newest ``keep``: no new reader uses them."""
        return self.versions(name)[: -max(keep, 1)]

    def current(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def read(self, name: str, table: str | None = None) -> DataFrame:
        """The newest version of ``name``, or of one of the ``table``s written together under it."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name} under {self.root}")
        return self.spark.read.parquet(f"{path}/{table}" if table else path)

    def has(self, name: str) -> bool:
        return self.current(name) is not None
