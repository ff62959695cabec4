"""Writing and reading warehouse tables as Parquet folders.

Tables are written as numbered versions (``<root>/<name>/v=<n>``). A new
version becomes current only after Spark has committed it (``_SUCCESS``), so
a failed write leaves the previous version readable, and readers never see a
half-written table. Old versions are kept; nothing is deleted here.

Folders that must be written exactly once (a streaming epoch, a batch of a
restartable append) use :func:`write_once`: each attempt writes a fresh
``attempt=<id>`` folder and the first attempt to finish is recorded in a
``_COMMITTED`` marker. A retry after a crash finds the marker and writes
nothing, or, if the crash came before the marker, writes a new attempt; the
abandoned attempt is never read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p, jvm = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _all_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p, _ = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    return sorted(int(m.group(1)) for st in fs.listStatus(p)
                  if (m := _VERSION.match(st.getPath().getName())))


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the latest committed version of a table, or None."""
    table_dir = f"{root.rstrip('/')}/{name}"
    vs = _versions(spark, table_dir)
    return f"{table_dir}/v={vs[-1]}" if vs else None


def read_current(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """The latest committed version of a table, or None if there is none. A
    partitioned table without rows can only be read with its ``schema``."""
    path = current_path(spark, root, name)
    if not path:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def spread_partitions(df: DataFrame, partition_by: list[str], sort_by: list[str] | None = None) -> DataFrame:
    """Arrange ``df`` for a partitioned write: Spark brings the rows of a table
    partition together and divides large ones by their size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so every file has a
    useful size. Rows are sorted by ``sort_by`` inside each file, so Parquet
    statistics skip row groups on those columns."""
    out = df.hint("rebalance", *partition_by)
    return out.sortWithinPartitions(*partition_by, *sort_by) if sort_by else out


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of table ``name`` under ``root`` and
    return its folder. The previous version stays intact if this fails."""
    spark = df.sparkSession
    table_dir = f"{root.rstrip('/')}/{name}"
    nxt = (max(_all_versions(spark, table_dir), default=0)) + 1
    path = f"{table_dir}/v={nxt}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt folder recorded as the content of ``folder``, or None."""
    fs, p, jvm = _fs(spark, f"{folder.rstrip('/')}/_COMMITTED")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{folder.rstrip('/')}/{name.strip()}" if name and name.strip() else None


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Make ``df`` the content of ``folder`` unless it already has committed
    content; returns the folder holding the data."""
    spark = df.sparkSession
    done = committed_attempt(spark, folder)
    if done is not None:
        return done
    name = f"attempt={uuid.uuid4().hex}"
    path = f"{folder.rstrip('/')}/{name}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # The marker appears whole or not at all: it is written under another name.
    fs, draft, jvm = _fs(spark, f"{path}._COMMITTED")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(name + "\n", "utf-8"))
    finally:
        out.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_COMMITTED")):
        return committed_attempt(spark, folder) or path
    return path


def committed_folders(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """``{n: data folder}`` for the committed ``<prefix>=<n>`` folders under
    ``root``."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix + "="):
            data = committed_attempt(spark, f"{root.rstrip('/')}/{name}")
            if data is not None:
                out[int(name.split("=", 1)[1])] = data
    return dict(sorted(out.items()))


def latest_folder(spark: SparkSession, root: str, prefix: str, below: int | None = None) -> str | None:
    """The data folder of the newest committed ``<prefix>=<n>`` under ``root``
    (with n below ``below``), or None. Older folders are not opened."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    numbers = [int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "=")]
    for n in sorted((n for n in numbers if below is None or n < below), reverse=True):
        if data := committed_attempt(spark, f"{root.rstrip('/')}/{prefix}={n}"):
            return data
    return None


def subfolders(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """``{n: path}`` of the folders ``<prefix>=<n>`` in ``folder``."""
    fs, p, _ = _fs(spark, folder)
    found = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(prefix + "=")]
    return {int(path.getName().split("=", 1)[1]): str(path) for path in found}


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for use with Python file APIs."""
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give the folder ``path`` the name ``to``, which must be free."""
    fs, p, jvm = _fs(spark, path)
    if exists(spark, to) or not fs.rename(p, jvm.org.apache.hadoop.fs.Path(to)):
        raise FileExistsError(f"cannot rename {path} to {to}")
