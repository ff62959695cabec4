"""Token ids of a corpus in compact binary blocks.

Ids are replaced by their frequency rank and written in byte-aligned
variable-length coding: one to four data bytes per rank, and their number in
separate control bytes (two bits per id, four ids per byte). A block is
decoded with one table lookup per control byte and one masked copy.

The blocks lie in Parquet files as two binary columns, so Spark's committed
writer and any file system Spark knows can hold them. Files, blocks and
documents are in ascending order of the document's id (nulls first; rows of
one id keep no order among themselves). A null text is an empty one. An empty
table gives no blocks and an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.staging import stage
from cardlake.llm.tokens import tokenizer_path, word_encoder

END_ID = 2
# Documents of one block hold about this many ids.
BLOCK_IDS = 1 << 20
# Data bytes of the four ids of every control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = extra
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    cells = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.sum(axis=1, dtype=np.uint8).tobytes(), cells[np.arange(4) <= extra[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`encode_ranks` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    cells = np.zeros((n, 4), np.uint8)
    cells[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return cells.view("<u4").reshape(-1)


def _flat(column: pa.BinaryArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, one after the other, and the number in each row."""
    if not len(column):
        return np.empty(0, kind), np.empty(0, np.int64)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind), np.diff(ends) // kind.itemsize


def encode_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, kind: np.dtype,
                     special_as_text: bool = False) -> DataFrame:
    """doc_id and ids (of type ``kind``, with the end id) of every document."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, special_as_text=special_as_text)
        for batch in batches:
            ids = [np.append(x, end_id).astype(kind).tobytes() for x in encoder.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        encoded, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids binary")


def id_ranking(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    """(id, n, rank): every id of the corpus, the most frequent at rank 0.
    At most as many rows as the vocabulary has entries."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(_flat(batch.column(0), kind)[0], minlength=len(totals))
            found[:len(totals)] += totals
            totals = found
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1)


def write_token_files(docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID, special_as_text: bool = False) -> None:
    """Encode every text, append ``end_id`` and write the ids beneath the new
    folder ``path``: the ranking in ``ranking``, the blocks in ``blocks``. ``special_as_text`` takes strings of
    special tokens for ordinary text."""
    spark, tokenizer = docs.sparkSession, tokenizer_path(tokenizer)
    largest = max(end_id, word_encoder(tokenizer).vocabulary - 1)
    kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    encoded = stage(encode_documents(docs, id_col, text_col, tokenizer, end_id, kind, special_as_text), "zstd")
    id_ranking(encoded, kind).coalesce(1).write.parquet(f"{path}/ranking")
    ranked = spark.read.parquet(f"{path}/ranking").toPandas()
    ranks = np.zeros(largest + 1, np.uint32)
    ranks[ranked["id"]] = ranked["rank"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, number, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, sizes = _flat(batch.column(1), kind)
            ends, first = np.concatenate([[0], np.cumsum(sizes)]), 0
            while first < len(batch):
                last = min(len(batch), int(np.searchsorted(ends, ends[first] + BLOCK_IDS)))
                control, data = encode_ranks(ranks[ids[ends[first]:ends[last]]])
                docs_of = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([start], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(docs_of)], pa.int32()), docs_of),
                     pa.array([sizes[first:last]], pa.list_(pa.int32())),
                     pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                    names=["shard", "block", "start", "doc_ids", "sizes", "control", "data"])
                number, start, first = number + 1, start + int(ends[last] - ends[first]), last

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, f"shard int, block int, start bigint, doc_ids array<{id_type}>, sizes array<int>, "
                         "control binary, data binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document read back from the files: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    ranked = spark.read.parquet(f"{path}/ranking").orderBy("rank").toPandas()
    ids_by_rank = ranked["id"].to_numpy(np.uint32)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file: the ids before it.
    shards = (blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)")).alias("n"))
              .withColumn("before", F.sum("n").over(Window.orderBy("shard")) - F.col("n")).select("shard", "before"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, docs_of, sizes, control, data = (batch.column(c)[row] for c in range(5))
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                ids = ids_by_rank[decode_ranks(control.as_py(), data.as_py(), int(ends[-1]))].astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [docs_of.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(shards, "shard")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "sizes", "control", "data")
            .mapInArrow(documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"))
