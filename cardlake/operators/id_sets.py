"""Exact sets of 64-bit ids, stored as bitmaps of 64 ids each.

One row holds the ids that share all but their last six bits: ``word`` is what
they share, and ``bits`` has one bit for each id that is present. A run of ids
takes a quarter byte for each; an id far from all others takes one row, so
scattered and negative ids cost little more than a list of them. Sets are
joined by combining the bits of equal words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.sql import q

SCHEMA = "word bigint, bits bigint"


def _word(id_col: str) -> Column:
    return F.shiftright(F.col(id_col), 6)


def id_set(rows: DataFrame, id_col: str) -> DataFrame:
    """The set of the ids in ``id_col``; NULL is no id."""
    return (rows.where(F.col(id_col).isNotNull()).groupBy(_word(id_col).alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, CAST({q(id_col)} & 63 AS INT)))").alias("bits")))


def union(sets: DataFrame) -> DataFrame:
    """One set of the rows of several."""
    return sets.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def _marked(rows: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    found = F.expr(f"coalesce(bit_get(bits, CAST({q(id_col)} & 63 AS INT)) = 1, false)")
    return rows.join(ids, _word(id_col) == F.col("word"), how).withColumn("_found", found)


def within(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is in the set."""
    return _marked(rows, id_col, ids, "inner").where("_found").select(*rows.columns)


def outside(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in the set, those without an id included."""
    return _marked(rows, id_col, ids, "left").where("NOT _found").select(*rows.columns)
