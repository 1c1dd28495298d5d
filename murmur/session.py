"""Where jobs keep what they write: under the shared folder the cluster names
in ``spark.checkpoint.dir``.

On a cluster the setting is required; only a local session without it gets a
temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the setting must be present. A local-mode session without it
    (a developer machine or a test) gets a fresh temporary folder, set as the
    context's checkpoint folder so that later jobs reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a context (Spark Connect) need the setting
        raise RuntimeError("spark.checkpoint.dir is not set") from None
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables or checkpoints "
                "need a shared folder visible to every executor")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="murmur-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "murmur", job, uuid.uuid4().hex)


def checkpointed(df, eager: bool = True):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(checkpoint_root(spark), "rdd"))
    return df.checkpoint(eager=eager)
