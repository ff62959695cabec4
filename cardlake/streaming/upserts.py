"""Upserted tables of which a micro-batch rewrites only what it touches.

The rows lie in numbered parts, for example one for each month. An epoch
writes the parts it changes to ``<table>/epoch=<n>`` and then a small list of
where each part's newest rows are to ``<table>/parts/epoch=<n>``. Readers
follow the newest list, so they see an epoch whole or not at all; the number
of parts bounds its length. Both writes happen once, also in a replay.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources import tables as TB


def touched_parts(rows: DataFrame, part: Column) -> set[int]:
    """The numbers of the parts that ``rows`` belong to."""
    return {n for (n,) in rows.select(part.cast("bigint")).distinct().collect()}


def part_folders(spark: SparkSession, table_dir: str, below: int | None = None) -> dict[int, str]:
    """Where the newest rows of each part are, as of the last epoch (below ``below``)."""
    listed = TB.latest_folder(spark, f"{table_dir}/parts", "epoch", below)
    if listed is None:
        return {}
    return dict(spark.read.schema("part bigint, folder string").parquet(listed).collect())


def read_parts(spark: SparkSession, table_dir: str, schema: str, below: int | None = None,
               parts: Collection[int] | None = None) -> DataFrame:
    """The table's rows (of some ``parts`` only) as of the last epoch (below ``below``)."""
    folders = [f for n, f in part_folders(spark, table_dir, below).items() if parts is None or n in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_parts(rows: DataFrame, part: Column, table_dir: str, epoch: int) -> None:
    """Make ``rows`` the new content of the parts that they belong to."""
    spark = rows.sparkSession
    if TB.committed_attempt(spark, f"{table_dir}/parts/epoch={epoch}"):
        return
    numbered = TB.spread_partitions(rows.withColumn("_part", part.cast("bigint")), ["_part"])
    written = TB.write_once(numbered, f"{table_dir}/epoch={epoch}", partition_by=["_part"])
    folders = part_folders(spark, table_dir, epoch) | TB.subfolders(spark, written, "_part")
    TB.write_once(spark.createDataFrame(list(folders.items()), "part bigint, folder string").coalesce(1),
                  f"{table_dir}/parts/epoch={epoch}")
