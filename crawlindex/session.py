"""Where the engine keeps intermediate state.

Iterative and multi-stage jobs store their intermediate tables under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a lost
executor or a restarted driver can pick up from stored data instead of
recomputing a long lineage.  The folder is read from the session; a
local session without one uses a folder in its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure RDD checkpoints use it.

    A local session without a configured folder gets one in its warehouse;
    a cluster session without one is an error, because executors cannot
    share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/crawlindex-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/crawlindex/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to co-partition iterative joins."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
