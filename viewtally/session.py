"""Where jobs keep the files they write between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and streaming checkpoints below it, so every executor
    sees them and they outlive a lost executor. A session without the setting uses a folder in
    its SQL warehouse, which every executor reaches as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/viewtally-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
