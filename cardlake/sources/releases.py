"""Releases: sets of tables that readers get together.

A load writes its tables into folders that nobody reads yet. One small record
(``<root>/releases/<number>.json``) then names all these folders and appears at
one moment, so readers see either every table of a load or none of it. A reader
takes a release once and reads all tables through it; later releases never
change what it sees. Folders of earlier releases are kept.

One load may release at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.sources.tables import _fs, exists, rename

_RECORD = re.compile(r"^(\d+)\.json$")


@dataclass(frozen=True)
class Release:
    """The folder of each table, and what the tables were loaded from."""

    number: int
    folders: dict[str, str]
    source: str = ""

    def table(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        """Table ``name`` of this release; a partitioned table without rows can
        only be read with its ``schema``."""
        return (spark.read.schema(schema) if schema else spark.read).parquet(self.folders[name])


def latest(spark: SparkSession, root: str) -> Release | None:
    """The newest release beneath ``root``, or None."""
    fs, folder, jvm = _fs(spark, f"{root.rstrip('/')}/releases")
    if not fs.exists(folder):
        return None
    numbers = [int(m[1]) for st in fs.listStatus(folder) if (m := _RECORD.match(st.getPath().getName()))]
    if not numbers:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers)}.json"))
    try:
        record = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Release(max(numbers), record["folders"], record["source"])


def release(spark: SparkSession, root: str, folders: dict[str, str], source: str = "") -> Release:
    """Let readers see ``folders`` from now on, all at once."""
    last = latest(spark, root)
    new = Release(last.number + 1 if last else 1, folders, source)
    record = f"{root.rstrip('/')}/releases/{new.number}.json"
    # The record appears whole: it is written under another name first.
    fs, draft, _ = _fs(spark, f"{record}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps({"folders": folders, "source": source}), "utf-8"))
    finally:
        out.close()
    if exists(spark, record):
        raise FileExistsError(f"another load has released {record}")
    rename(spark, str(draft), record)
    return new
