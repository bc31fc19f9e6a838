"""Session settings and the shared folder that jobs write into.

Jobs that write tables (reports, quarantine sinks, stream checkpoints, a
CSV copy) put them under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the
loss of any one of them. Each run takes a fresh sub-folder, so reruns and
concurrent runs never clash.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time from real shuffle sizes: coalesce small partitions,
    # split skewed join partitions, switch to broadcast when a side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings this library relies on, where allowed."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master with no folder configured, a fresh one is made and
    registered; on a cluster the setting must be present, since a folder
    local to one machine is not visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="nogood-checkpoints-")
    spark.sparkContext.setCheckpointDir(made)
    return spark.sparkContext.getCheckpointDir() or made


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = base.rstrip("/") + f"/nogood-runs/{job}/{uuid.uuid4().hex}"
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts lineage, survives lost executors, and gives later joins a real
    size to plan with.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
