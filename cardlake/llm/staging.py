"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cardlake.session import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, compression: str = "snappy", free_shuffles: bool = False) -> DataFrame:
    """``df`` written once as Parquet beneath the shared work folder and read
    back, so later steps and lost executors never recompute it. The folder is
    new in every call and stays until the work folder is cleared.

    With ``free_shuffles`` Spark deletes the shuffle files of this write at its
    end, as the written table takes their place, and not at some later time."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/staged/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true" if free_shuffles else before)
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
