"""Merging the small files of partitioned catalog tables.

Repeated appends leave many small files in every partition. :func:`compact`
writes the rows of such a partition into a new folder and then points the
catalog's partition to it, in one metadata step: readers see the old files or
the new, and a run that stops leaves every partition as one or the other. The
old files stay where they are, for readers that still use them.

Appends to the table must wait until the run has ended.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.sql import q
from cardlake.session import work_dir

TARGET_FILE_BYTES = 128 << 20


def data_files(table: DataFrame, partition: str) -> DataFrame:
    """The files that readers of ``table`` use: partition value, path and bytes."""
    return (table.groupBy(partition, F.col("_metadata.file_path").alias("path"))
            .agg(F.max("_metadata.file_size").alias("bytes")))


def _fragmented(table: DataFrame, partition: str, target_bytes: int) -> DataFrame:
    """The partitions to rewrite, and ``into``: how many files each becomes. A
    partition smaller than the target should be one file; a larger one may
    have one file under half of it."""
    return (data_files(table, partition).groupBy(F.col(partition).alias("_part"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
                 F.count_if(F.col("bytes") < target_bytes / 2).alias("small"))
            .where(((F.col("bytes") < target_bytes) & (F.col("files") > 1)) | (F.col("small") > 1))
            .select("_part", F.least("files", F.greatest(F.lit(1), F.floor(F.col("bytes") / target_bytes))).alias("into")))


def compact(spark: SparkSession, table: str, partition: str, *, sort_by: tuple[str, ...] = (),
            target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Merge the small files of ``table``, which is partitioned by the numeric
    column ``partition``; returns the number of partitions rewritten.

    Only partitions that need it are read. Their rows are dealt evenly over
    the files, whatever their values. Merged files can turn out smaller than
    the sum of the old ones, so the sizes are looked at again until no
    partition needs another run."""
    rewritten: set = set()
    while due := {r["_part"]: r["into"] for r in _fragmented(spark.table(table), partition, target_bytes).collect()}:
        rows = spark.table(table)
        value = F.col(partition)
        wanted = value.isin([v for v in due if v is not None])
        rows = rows.where(wanted | value.isNull() if None in due else wanted)
        # Every new file is written by a task of its own.
        first = dict(zip(due, accumulate(due.values(), initial=0)))
        into = spark.createDataFrame([(part, files, first[part]) for part, files in due.items()],
                                     f"_part {dict(rows.dtypes)[partition]}, _into bigint, _first bigint")
        folder = f"{work_dir(spark)}/compacted/{uuid.uuid4().hex}"
        (rows.withColumn("_row", F.monotonically_increasing_id())
         .join(F.broadcast(into), value.eqNullSafe(F.col("_part")))
         .repartitionById(sum(due.values()), (F.col("_first") + F.pmod("_row", "_into")).cast("int"))
         .sortWithinPartitions(partition, *sort_by)
         .select(*rows.columns).write.partitionBy(partition).parquet(folder))
        for part in due:
            name = "__HIVE_DEFAULT_PARTITION__" if part is None else part
            spark.sql(f"ALTER TABLE {table} PARTITION ({q(partition)} = {'null' if part is None else part}) "
                      f"SET LOCATION '{folder}/{partition}={name}'")
        spark.catalog.refreshTable(table)
        rewritten |= set(due)
    return len(rewritten)
