"""Appending to and reading from a relational database over JDBC.

Appends are written by the executors in batches, one connection per
partition. Reads are split into ``num_partitions`` ranges of a numeric key
(Spark's ``partitionColumn``/``lowerBound``/``upperBound``): the bounds only
set the stride, rows below or above them land in the first or last range,
so no row is lost or repeated at range borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` at ``url``."""
    w = df.write.mode("append").option("batchsize", batch_size)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    w.jdbc(url, table, properties=properties or {})


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str,
                     num_partitions: int, properties: dict[str, str] | None = None,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``key``.

    Without ``bounds`` the key's minimum and maximum are queried first (one
    small aggregate pushed to the database)."""
    props = properties or {}
    if bounds is None:
        mm = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
        lo, hi = (mm["LO"] if "LO" in mm else mm["lo"]), (mm["HI"] if "HI" in mm else mm["hi"])
        bounds = (int(lo or 0), int(hi or 0))
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=num_partitions, properties=props)


def round_trip_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast columns read back from a database to the types of ``like``."""
    types = dict(like.dtypes)
    return df.select(*[F.col(c).cast(types[c.lower()]).alias(c.lower()) for c in df.columns])
