"""Where jobs that write keep their folders.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder under the system temporary directory, and it records the choice
in the session so checkpoints land there too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage"
            )
        root = tempfile.mkdtemp(prefix="headline-lake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/headline_lake/{purpose}-{uuid.uuid4().hex}"
