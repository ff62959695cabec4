"""Reading raw JSON exports with a declared schema.

The exports are multi-line JSON documents (one array of records per file).
A declared schema avoids the extra pass schema inference makes over every
file, keeps integer columns as bigint, and reads timestamps as instants. A
multi-line file cannot be split, so parallelism comes from the number of
files; JSON Lines input is split freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.schemas import RAW_CREDIT

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def read_json(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Records of the JSON files under ``path`` with ``schema``.

    Malformed records fail the read instead of silently becoming NULL rows."""
    return (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true")
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .json(path))


def read_credit_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw card transactions from multi-line JSON exports."""
    return read_json(spark, path, RAW_CREDIT)
