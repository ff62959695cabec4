"""The shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write beneath it,
    so that every executor sees the files and lost executors can be replaced
    without losing work. On a cluster the setting must be present; a
    single-machine (``local``) session without it gets a fresh folder of its
    own, which also becomes the session's checkpoint folder."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        path = tempfile.mkdtemp(prefix="cardlake-work-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write beneath :func:`work_dir`."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/checkpoints")
    return path
