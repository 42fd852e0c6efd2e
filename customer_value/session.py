"""Session helpers: shared checkpoint folder and fresh work folders under it.

Iterative jobs (the model fits) and the table-writing jobs cut lineage by
checkpointing or by writing tables.  Both go to the folder that the cluster
names in ``spark.checkpoint.dir``: a shared file system every executor can
reach, so a lost executor never takes the only copy of a stage with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting (a test or a laptop run) gets a private temporary
    folder; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="customer-value-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a DataFrame is scanned many times (the iterative fits): the
    passes then read a stable copy, and a lost executor re-reads files instead
    of recomputing the whole ledger aggregation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
