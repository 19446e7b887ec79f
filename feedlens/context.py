"""Where jobs keep what they write: the shared checkpoint folder of the session.

Streaming checkpoints, sink folders, quarantine tables and lineage cuts all go
under the folder the cluster names in ``spark.checkpoint.dir``. Every call gets
a fresh sub-folder, so concurrent jobs never share state by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the folder set with ``setCheckpointDir`` is
    used, and failing that a folder inside the session's warehouse. A warehouse
    on a machine's own disk will do for a local session only; on a cluster it
    is an error, as executors don't see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        one_machine = (spark.conf.get("spark.master", None) or "").startswith("local")
        if not warehouse or (warehouse.startswith("file:") and not one_machine):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = warehouse.rstrip("/") + "/_feedlens_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/feedlens/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
