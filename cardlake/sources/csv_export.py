"""CSV extracts of the warehouse tables.

The extract is written by the executors as a folder of part files, each with
the header, in a fixed column order; nothing passes through the driver. The
newest extract is always the folder ``<target>/current``, which any CSV reader
can read. An export writes elsewhere first and then takes that name; the extract
before it stays as ``<target>/replaced-<id>``, as nothing is deleted here. A run
that stops between the two renames leaves no ``current``; the next run makes it.
Quoting follows RFC 4180: fields holding a comma, quote or line break are
quoted with inner quotes doubled, NULL is an empty field and empty text is
``""``; leading and trailing blanks are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources import tables as TB

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> str:
    """Write ``df``'s ``columns`` (in that order) as the current extract at
    ``path``: UTF-8 CSV part files with a header, values as text. Returns its
    folder."""
    run = uuid.uuid4().hex
    fresh, current = f"{path.rstrip('/')}/next-{run}", current_extract(path)
    (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
       .write.mode("errorifexists").options(**CSV_OPTIONS).csv(fresh))
    if TB.exists(df.sparkSession, current):
        TB.rename(df.sparkSession, current, f"{path.rstrip('/')}/replaced-{run}")
    TB.rename(df.sparkSession, fresh, current)
    return current


def current_extract(path: str) -> str:
    """Folder of the newest extract at ``path``."""
    return f"{path.rstrip('/')}/current"


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the current extract back with every column as text, exactly as
    written: an empty field is NULL and ``""`` is empty text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).options(**READ_OPTIONS)
            .option("nullValue", None).option("emptyValue", "")
            .csv(current_extract(path)))
