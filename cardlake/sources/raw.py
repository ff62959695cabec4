"""Raw input tables, one Parquet dataset per source, in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan raw table ``name`` (e.g. ``raw_credit``) stored as
    ``<folder>/<name>.parquet``.

    The declared schema is given to the reader, so no footer has to be read
    to plan the scan and a file with other column types fails fast; Parquet
    column pruning and filter pushdown stay available to every job built on
    the scan."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
