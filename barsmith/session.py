"""Where jobs keep their working tables.

Working tables go under the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder of its own; a cluster session without it is refused,
because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for working tables")
        root = tempfile.mkdtemp(prefix="barsmith-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run's working tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/barsmith/{label}-{uuid.uuid4().hex[:12]}"
