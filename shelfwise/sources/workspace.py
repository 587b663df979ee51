"""Where jobs write their outputs, checkpoints and streaming state.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), so a
lost executor never takes written state with it.  Only a local-mode session
without such a setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the session's checkpoint root for one job's files.

    With ``fresh`` (the default) every call gets a new folder, so a job never
    reads files left behind by an earlier run.
    """
    path = "/".join([_checkpoint_root(spark), "shelfwise", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
