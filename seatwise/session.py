"""Session settings the jobs are designed for, and where jobs keep their output.

Adaptive execution re-plans joins and shuffles from measured sizes: a dimension
that turns out small becomes a broadcast, a partition holding a hot key (a
kiosk account with a large share of all bookings) is split by skew-join handling,
and small shuffle partitions are coalesced.
"""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options above on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # a static option already fixed by the cluster stays as it is
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs write their tables and streaming checkpoints below it and cut long lineage
    with reliable checkpoints there. Raises when neither is set.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A job's own folder below the shared folder."""
    return f"{shared_dir(spark)}/seatwise/{name}"

