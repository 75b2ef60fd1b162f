"""Session construction and shared work folders.

Jobs that write intermediate tables put them in a fresh folder under the cluster's checkpoint
directory (``spark.checkpoint.dir``), which every executor can reach. A local session without one
gets a private temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def make_session(master: str | None = None, app: str = "labelforge", shuffle_partitions: int | None = None,
                 extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelforge-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint directory for one job's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/labelforge/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and return it read back.

    Cuts the lineage of a result that later steps read several times: the plan runs once (a
    reliable ``checkpoint()`` would run it twice unless persisted), the copy sits on shared
    storage that survives lost executors, and reads of it prune columns and push filters.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range buckets with the cluster."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
