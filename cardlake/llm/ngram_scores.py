"""Scoring texts with a word bigram model.

The model is a weighted backoff automaton. Every word is a state whose arcs
are all the word pairs seen in training; their discounted probabilities leave
a rest, which the state's failure arc spreads over all other words in
proportion to their own frequency. A text is read once from left to right;
each word follows an arc or the failure arc, and the log-probabilities add up.

The words and word pairs with at least a given share of all training words are
shipped to every task; their number is bounded whatever the corpus. The many
rare words and rare pairs stay in distributed tables that grow with the
corpus, and the scores they add are looked up there. They have few occurrences
by definition, so no key is hot. What passes between tasks is packed: a row
holds sorted arrays of many pairs, which take a few bytes for each.

A-Z are lower-cased and words are divided by ASCII white space; each text ends
with an end token. A null text is an empty one. Repeated rows are texts of
their own. Without training texts every word is unknown.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.staging import stage

# Share of all training tokens from which a word or a pair is shipped to every
# task. There are at most 1 / MIN_SHARE of either; the others are joined in.
MIN_SHARE = 5e-7
# Distinct keys that a task counts before it hands them on.
HELD_KEYS = 400_000
# The pairs lie in buckets of about so many training tokens, each held by one task.
BUCKET_TOKENS, MIN_BUCKETS = 4_000_000, 8
# Bytes of text whose steps a task holds at once.
PIECE_BYTES = 8 << 20
# End token and start of a text among the words; words hold no white space.
END, START = b"\n", b" "


_stage = partial(stage, compression="zstd", free_shuffles=True)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _word_key(word: bytes) -> int:
    """A negative 64-bit hash that stands for a word without a number."""
    import xxhash

    return (xxhash.xxh64_intdigest(word) | 1 << 63) - (1 << 64)


def _counts_of(totals: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(totals.keys())), pa.array(list(totals.values()), pa.int64())], names=["k", "n"])


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, n) of every word of the texts and of the end token."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter({END: 0})
        for batch in batches:
            for text in batch.column(0).to_pylist():
                totals.update(_words(text))
                totals[END] += 1
                if len(totals) > HELD_KEYS:
                    yield _counts_of(totals)
                    totals = Counter({END: 0})
        yield _counts_of(totals)

    return (texts.select(F.col(text_col)).mapInArrow(counted, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"))


@dataclass(frozen=True)
class Automaton:
    """The frequent part of the model. states: the number of each frequent
    word; arcs: sorted keys (state and next word); arc_scores; failure: of each
    state; own: log10 of each frequent word's own probability; own_counts;
    unknown: log10 for unseen words; discount and tokens give those of rare words."""

    states: dict[bytes, int]
    arcs: np.ndarray
    arc_scores: np.ndarray
    failure: np.ndarray
    own: np.ndarray
    own_counts: np.ndarray
    unknown: float
    discount: float
    tokens: int
    distinct: int


def _discount(ones: int, twos: int) -> float:
    """The absolute discount by the numbers of things seen once and twice."""
    return ones / (ones + 2 * twos) if ones and twos else 0.5


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a bounded length of text, their last column."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // PIECE_BYTES, prepend=0))
        for start, end in pairwise([0, *cuts[cuts > 0], batch.num_rows]):
            yield batch.slice(start, end - start)


def _packed(**columns) -> bytes:
    sink, table = pa.BufferOutputStream(), pa.table(columns)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _numbers(data: bytes) -> list[np.ndarray]:
    return [c.to_numpy() for c in _unpacked(data).columns]


def _pair_key(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair. Numbers of words are far below 2 ** 32 and keys
    are hashes, so the sums differ."""
    return state * np.int64(0x1E3779B97F4A7C15) + word


def _dealt(buckets: int, **columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The pairs in ``columns`` (state, word and what belongs to them) by bucket.
    All pairs of a rare state share one; those of a frequent state are spread.
    Sorted pairs take few bytes."""
    state, word = columns["state"], columns["word"]
    mixed = _pair_key(_pair_key(state, np.where(state >= 0, word, 0)), np.int64(0))
    bucket = (mixed.view(np.uint64) >> np.uint64(33)).astype(np.int64) % buckets
    order = np.lexsort((word, state, bucket))
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for i in np.unique(bucket).tolist():
        rows = order[ends[i - 1] if i else 0:ends[i]]
        yield i, _packed(**{name: column[rows] for name, column in columns.items()})


def train(texts: DataFrame, *, text_col: str = "text", min_share: float = MIN_SHARE) -> tuple[Automaton, DataFrame, DataFrame]:
    """The automaton; the words not in it (key, n, own, failure); and the pairs
    not in it (state, word, n, more), where ``more`` is what log10 of the
    pair's probability exceeds that of the way over the failure arc by."""
    words = _stage(word_counts(texts, text_col))
    tokens, distinct, ones, twos = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    least = max(2, math.ceil(min_share * tokens))
    frequent = words.where((F.col("n") >= least) | (F.col("word") == F.lit(END))).orderBy(F.desc("n"), "word").toPandas()
    states = {bytes(w): i for i, w in enumerate(frequent["word"])}
    counts = frequent["n"].to_numpy(np.int64)
    discount = _discount(ones, twos)
    own = np.log10(np.maximum(counts - discount, 1e-9) / max(1, tokens)) if len(counts) else np.zeros(0)
    unknown = math.log10(discount * distinct / tokens) if tokens else 0.0

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_word_key(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column(1)], names=["key", "n"])

    buckets = _buckets(tokens)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            state, word, _ = _steps(states, piece.column(0))
            _, at, n = np.unique(_pair_key(state, word), return_index=True, return_counts=True)
            yield _rows_of(_dealt(buckets, state=state[at], word=word[at], n=n), ["bucket", "pairs"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_numbers(data) for batch in batches for data in batch.column(1).to_pylist()]
        if parts:
            state, word, n = map(np.concatenate, zip(*parts))
            _, at, pair = np.unique(_pair_key(state, word), return_index=True, return_inverse=True)
            total = np.bincount(pair, n).astype(np.int64)
            order = np.lexsort((word[at], state[at]))
            columns = [pa.array(c[order]) for c in (state[at], word[at], total)]
            yield from pa.table(columns, names=["state", "word", "n"]).to_batches(max_chunksize=100_000)

    rare = (words.where((F.col("n") < least) & (F.col("word") != F.lit(END))).mapInArrow(keyed, "key bigint, n bigint")
            .withColumn("own", F.log10((F.col("n") - discount) / max(1, tokens))))
    pairs = _stage(texts.select(F.col(text_col)).mapInArrow(paired, "bucket int, pairs binary")
                   .repartitionById(buckets, F.col("bucket")).mapInArrow(counted, "state bigint, word bigint, n bigint"))

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, word = (c.to_numpy() for c in batch.columns)
            first = np.flatnonzero(np.diff(state, prepend=~state[:1]))
            arcs = np.diff(first, append=len(state))
            covered = np.add.reduceat(10 ** own[word], first) if len(first) else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (state[first], arcs, covered)], names=["state", "arcs", "covered"])

    # Each pair of a state gives half an occurrence to the failure arc.
    to_rare = pairs.join(rare.select(F.col("key").alias("word"), "own"), "word").select(
        "state", F.lit(1).cast("bigint").alias("arcs"), F.pow(F.lit(10.0), "own").alias("covered"))
    followed = _stage(pairs.where("word >= 0").select("state", "word").mapInArrow(followers, "state bigint, arcs bigint, covered double")
                      .unionByName(to_rare).groupBy("state").agg(F.sum("arcs").alias("arcs"), F.sum("covered").alias("covered")))
    rare = _stage(rare.join(followed.withColumnRenamed("state", "key"), "key").select(
        "key", "n", "own", F.log10(0.5 * F.col("arcs") / F.col("n") / (1 - F.col("covered"))).alias("failure")))
    texts_n = counts[states[END]] if END in states else 0
    seen = np.append(counts, texts_n)  # how often each state is left
    of_states = followed.where("state >= 0").toPandas()
    failure = np.zeros(len(seen))
    at = of_states["state"].to_numpy(np.int64)
    failure[at] = np.log10(0.5 * of_states["arcs"].to_numpy(float) / seen[at] / (1 - of_states["covered"].to_numpy(float)))

    arcs = pairs.where(F.col("n") >= least).orderBy("state", "word").toPandas()
    source, target, n = (arcs[c].to_numpy(np.int64) for c in ("state", "word", "n"))
    model = Automaton(states, source << 32 | target, np.log10((n - 0.5) / seen[source]), failure, own, counts,
                      unknown, discount, tokens, distinct)
    leaving = np.log10(np.maximum(seen, 1)) + failure

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.append(own, np.nan)[at]), pa.array(leaving[at])],
                                             names=["key", "own", "leaving"])

    # One row for each key, so that Spark leaves these joins out where only counts are read.
    values = (texts.sparkSession.range(len(seen)).mapInArrow(valued, "key bigint, own double, leaving double")
              .unionByName(rare.select("key", "own", (F.log10("n") + F.col("failure")).alias("leaving")))
              .groupBy("key").agg(F.first("own").alias("own"), F.first("leaving").alias("leaving")))
    others = (pairs.where(F.col("n") < least)
              .join(values.select(F.col("key").alias("word"), "own"), "word", "left")
              .join(values.select(F.col("key").alias("state"), "leaving"), "state", "left"))
    return model, rare, others.select("state", "word", "n", (F.log10(F.col("n") - 0.5) - F.col("leaving") - F.col("own")).alias("more"))


def _buckets(tokens: int) -> int:
    return max(MIN_BUCKETS, -(-tokens // BUCKET_TOKENS))


def _rows_of(rows: Iterable[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of numbers with packed arrays at the end."""
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [*[pa.int64() if name == "origin" else pa.int32() for name in names[:-1]], pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _steps(states: dict[bytes, int], texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every step of the texts: the state that it leaves, the next word and the
    text's place. A text goes from the start state over its words to the end.
    Words have their number or a negative key (not in the automaton)."""
    get, end, paths = states.get, states.get(END, -1), [np.empty(0, np.int64)]
    for text in texts.to_pylist():
        words = _words(text)
        path = np.fromiter(chain((len(states),), map(get, words, repeat(-1)), (end,)), np.int64, len(words) + 2)
        for i in np.flatnonzero(path[1:-1] < 0).tolist():
            path[i + 1] = _word_key(words[i])
        paths.append(path)
    lengths = np.array([len(p) for p in paths[1:]], np.int64)
    path, text = np.concatenate(paths), np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    within = text[1:] == text[:-1]
    return path[:-1][within], path[1:][within], text[1:][within]


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` is in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _sorted_columns(parts: list[list[np.ndarray]], width: int, key: Callable[..., np.ndarray]) -> list[np.ndarray]:
    """The joined columns of ``parts``, sorted by a key that comes first."""
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * width
    keys = key(*columns)
    order = np.argsort(keys)
    return [keys[order], *[c[order] for c in columns]]


# What the rows of both exchanges hold, in the order in which a task reads them.
RARE, PAIRS, STEPS, TEXTS = range(4)
ROWS, SUMS, COUNTS, LEFT = range(4)


def score_texts(docs: DataFrame, model: Automaton, rare: DataFrame, pairs: DataFrame, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known (tokens seen in training), score (log10 of
    the text's probability) and base_score (by word counts alone, plus one).

    Steps that are not on the automaton's arcs go to the bucket that holds the
    counts of their pairs, and what they add comes back to their texts. ``docs``
    must give its rows in the same order when a task is repeated, as files do."""
    buckets, counts = _buckets(model.tokens), model.own_counts
    seen = np.append(counts, counts[model.states[END]] if END in model.states else 0)
    own, failure, discount, tokens, unknown = model.own, model.failure, model.discount, model.tokens, model.unknown
    base_total = math.log10(tokens + model.distinct + 1)
    names = ["bucket", "kind", "origin", "data"]

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, piece in enumerate(_pieces(batches)):
            state, word, text = _steps(model.states, piece.column(1))
            known, size, origin = word >= 0, piece.num_rows, task << 32 | i
            at, on_arc = _at(model.arcs, np.where(known & (state >= 0), state << 32 | word, -1))
            n_tokens = np.bincount(text, minlength=size)
            rows = _packed(doc_id=piece.column(0), n_tokens=n_tokens, n_known=np.bincount(text[known], minlength=size),
                           score=np.bincount(text[on_arc], model.arc_scores[at[on_arc]], size),
                           base=np.bincount(text[known], np.log10(counts[word[known]] + 1), size) - n_tokens * base_total)
            off = ~on_arc
            dealt = _dealt(buckets, state=state[off], word=word[off], text=text[off])
            yield _rows_of([(task % buckets, TEXTS, origin, rows), *[(b, STEPS, origin, data) for b, data in dealt]], names)

    def deal_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, word, n = (c.to_numpy() for c in batch.columns)
            yield _rows_of([(b, PAIRS, 0, data) for b, data in _dealt(buckets, state=state, word=word, n=n)], names)

    def deal_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, n, leave = (c.to_numpy() for c in batch.columns)
            yield _rows_of([(b, RARE, 0, data) for b, data in _dealt(buckets, state=key, word=np.zeros_like(key), n=n, failure=leave)], names)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tables = {RARE: [], PAIRS: []}, None
        for batch in batches:
            for kind, origin, data in zip(*(c.to_pylist() for c in batch.columns)):
                if kind in held:
                    held[kind].append(_numbers(data))
                    continue
                if kind == TEXTS:
                    yield _rows_of([(ROWS, origin, data)], names[1:])
                    continue
                if tables is None:
                    tables = (_sorted_columns(held[RARE], 4, lambda state, *_: state),
                              _sorted_columns(held[PAIRS], 3, lambda state, word, _: _pair_key(state, word)))
                    held = {RARE: [], PAIRS: []}
                (rare_keys, _, _, rare_n, rare_failure), (pair_keys, _, _, pair_n) = tables
                state, word, text = _numbers(data)
                of_rare, left_n, leave = state < 0, seen[np.maximum(state, 0)], failure[np.maximum(state, 0)]
                at, there = _at(rare_keys, state[of_rare])
                left_n[of_rare], leave[of_rare] = (np.where(there, c[at], 0) if len(c) else 0 for c in (rare_n, rare_failure))
                at, found = _at(pair_keys, _pair_key(state, word))
                # The other words are frequent, or their counts are in another bucket.
                frequent, missing = ~found & (word >= 0), ~found & (word < 0)
                score = leave
                score[found] = np.log10((pair_n[at[found]] - 0.5) / left_n[found])
                score[frequent] += own[word[frequent]]
                texts = np.flatnonzero(np.bincount(text))
                sums = [np.bincount(text, c)[texts] for c in (score, of_rare & (left_n > 0), np.where(of_rare, np.log10(left_n + 1), 0))]
                keys, first = np.unique(state[of_rare], return_index=True)
                yield _rows_of([(SUMS, origin, _packed(text=texts.astype(np.int32), score=sums[0], n_known=sums[1].astype(np.int32), base=sums[2])),
                                (COUNTS, origin, _packed(key=keys, n=left_n[of_rare][first])),
                                (LEFT, origin, _packed(text=text[missing], key=word[missing]))], names[1:])

    def finished(rows: pa.Table, sums: list[np.ndarray], known: list, left: list) -> pa.RecordBatch:
        key, _, n = _sorted_columns(known, 2, lambda key, _: key)
        for text, word in left:
            at, there = _at(key, word)
            n_word = np.where(there, n[at], 0) if len(n) else np.zeros(len(word), np.int64)
            sums[1] += np.bincount(text, np.where(n_word > 0, np.log10(np.maximum(n_word - discount, 1e-9) / max(1, tokens)), unknown), len(sums[1]))
        columns = [rows.column("doc_id").combine_chunks(), rows.column("n_tokens").combine_chunks(), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "score", "base_score"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            for kind, data in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == ROWS:
                    if rows is not None:
                        yield finished(rows, sums, known, left)
                    rows, known, left = _unpacked(data), [], []
                    sums = [rows.column(c).to_numpy().astype(float) for c in ("n_known", "score", "base")]
                elif kind == SUMS:
                    text, score, n_known, base = _numbers(data)
                    for total, more in zip(sums, (n_known, score, base)):
                        total[text] += more
                else:
                    (known if kind == COUNTS else left).append(_numbers(data))
        if rows is not None:
            yield finished(rows, sums, known, left)

    kind = docs.schema[id_col].dataType.simpleString()
    dealt = "bucket int, kind int, origin bigint, data binary"
    return (docs.select(F.col(id_col), F.col(text_col)).mapInArrow(traverse, dealt)
            .unionByName(pairs.select("state", "word", "n").mapInArrow(deal_pairs, dealt))
            .unionByName(rare.select("key", "n", "failure").mapInArrow(deal_rare, dealt))
            .repartitionById(buckets, F.col("bucket")).sortWithinPartitions("kind")
            .select("kind", "origin", "data").mapInArrow(looked_up, "kind int, origin bigint, data binary")
            .repartitionById(buckets, F.pmod(F.shiftright("origin", 32), F.lit(buckets)).cast("int")).sortWithinPartitions("origin", "kind")
            .select("kind", "data").mapInArrow(summed, f"doc_id {kind}, n_tokens bigint, n_known bigint, score double, base_score double"))
