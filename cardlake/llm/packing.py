"""Packing documents into token sequences of a fixed length.

Hierarchical residual packing: every task cuts its documents into pieces and
packs them by best fit, largest first. Sequences that are nearly full are
final; the underfull ones become items of the next round, in which fewer
tasks each see the leftovers of several earlier ones. The rounds end when the
leftovers of one task would no longer fit into its bound, or one task has
seen them all. Only lengths and positions travel, never texts.

Every row is a document of its own: repeated rows and repeated ids are packed
as often as they occur. A null text is an empty one, and an empty document
still has its end token. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.staging import stage
from cardlake.llm.tokens import REMEMBERED_WORDS, WordEncoder, tokenizer_path, word_encoder

SEQUENCE_TOKENS = 2048
# Leftover sequences that one task of a later round packs at most.
OPEN_PER_TASK = 50_000
# Tasks whose leftovers meet in one task of the next round.
FAN_IN = 16


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For items of 1 to ``capacity``: the bin of each and its place there.
    Each item, largest first, goes to the fullest bin that still takes it."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: there is a bin with room for r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], places[item] = chosen, capacity - room
        if room := room - size:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins, places


def _packed(sizes: np.ndarray, items: pa.StructArray, per_bin: np.ndarray, capacity: int,
            schema: pa.Schema) -> pa.RecordBatch:
    """Bins of ``sizes`` tokens, each holding the next ``per_bin`` items,
    packed into fewer bins."""
    to, place = best_fit(sizes, capacity)
    order = np.lexsort((place, to))
    first = np.cumsum(per_bin) - per_bin
    counts = per_bin[order]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    picked = np.repeat(first[order] - ends + counts, counts) + np.arange(total)
    moved = items.take(pa.array(picked))
    fields = {f.name: moved.field(f.name) for f in items.type}
    fields["offset"] = pa.array(fields["offset"].to_numpy(zero_copy_only=False)
                                + np.repeat(place[order], counts))
    n = int(to.max()) + 1 if len(to) else 0
    in_bin = np.bincount(to, weights=per_bin, minlength=n).astype(np.int64)
    used = np.bincount(to, weights=sizes, minlength=n).astype(np.int64)
    pieces = pa.StructArray.from_arrays(list(fields.values()), fields=list(items.type))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(in_bin)]), pa.int32()), pieces)
    return pa.RecordBatch.from_arrays([pa.array(used), lists.cast(schema.field("pieces").type)], schema=schema)


def _piece_type(id_type: pa.DataType) -> pa.StructType:
    return pa.struct([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64()),
                      ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])


def _bins_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("used", pa.int64()), ("pieces", pa.list_(_piece_type(id_type)))])


def _cut(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int, capacity: int) -> Iterator[pa.StructArray]:
    """The pieces of each document: its ids and the end id, cut only where it
    is longer than a sequence."""
    for batch in batches:
        rows: list[tuple[int, int, int, int, int]] = []
        for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
            ids = np.append(ids, end_id).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start:start + capacity]
                rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
        at, *columns = np.array(rows, np.int64).reshape(-1, 5).T
        kind = _piece_type(batch.column(0).type)
        arrays = [batch.column(0).take(pa.array(at)), *map(pa.array, columns), pa.array(np.zeros(len(at), np.int64))]
        yield pa.StructArray.from_arrays([a.cast(f.type) for a, f in zip(arrays, kind)], fields=list(kind))


def pack_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                   remembered_words: int = REMEMBERED_WORDS, special_as_text: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start (the document's tokens
    before it), length, ids_crc32 (of its ids as little-endian 32-bit
    integers), sequence_id and offset (its place in that sequence).
    ``remembered_words`` bounds what the tokenizer keeps in a worker's memory;
    ``special_as_text`` takes strings of special tokens for ordinary text."""
    path, full = tokenizer_path(tokenizer), capacity - capacity // 128
    schema = "used bigint, pieces array<struct<doc_id:{},piece:int,start:bigint,length:bigint," \
             "ids_crc32:bigint,offset:bigint>>".format(docs.schema[id_col].dataType.simpleString())

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if cut := list(_cut(batches, word_encoder(path, remembered_words, special_as_text), end_id, capacity)):
            items = pa.concat_arrays(cut)
            sizes = items.field("length").to_numpy()
            yield _packed(sizes, items, np.ones(len(sizes), np.int64), capacity, _bins_schema(items.type[0].type))

    def next_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if got := list(batches):
            bins = pa.Table.from_batches(got).combine_chunks()
            lists = bins.column("pieces").combine_chunks()
            items = lists.flatten()
            kind = _piece_type(items.type[0].type)
            items = pa.StructArray.from_arrays([items.field(f.name) for f in kind], fields=list(kind))
            yield _packed(bins.column("used").to_numpy(), items,
                          np.diff(lists.offsets.to_numpy()).astype(np.int64), capacity, _bins_schema(kind[0].type))

    packed = stage(docs.select(F.col(id_col), F.col(text_col).cast(T.StringType()))
                   .mapInArrow(first_round, schema))
    done, tasks = [packed.where(F.col("used") >= full)], packed.rdd.getNumPartitions() * FAN_IN
    left = packed.where(F.col("used") < full)
    while True:
        bound = -(-left.count() // OPEN_PER_TASK)
        last = tasks // FAN_IN <= max(1, bound)
        tasks = max(1, bound, tasks // FAN_IN)
        packed = stage(left.repartition(tasks).mapInArrow(next_round, schema))
        if last:
            done.append(packed)
            break
        done.append(packed.where(F.col("used") >= full))
        left = packed.where(F.col("used") < full)
    bins = done[0]
    for more in done[1:]:
        bins = bins.unionByName(more)
    return (bins.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
            .select("sequence_id", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset"))
