"""Token counts that follow edits without encoding whole texts again.

Every document keeps a segment tree over its pre-tokens: a leaf is a run of
whole words with its characters and tokens, an inner node the sum of its two
children. An edit encodes again only the leaves that it touches, together with
the characters on either side of it, and updates the sums above them.

Leaves begin at white space that follows a word, where the tokenizer always
ends a token, so their counts add up to that of the whole text (the tests
compare both).

A null text is an empty one. Offsets count code points of the stored text.
Where edits of one document overlap, the earlier start wins (of equal starts
the smaller ``edit_id``) and the others are ignored, as are edits that begin
outside the text or have a null field; a length beyond the text's end stops there.
Insertions at one place do not overlap: all are made, in the order of their
``edit_id``, together with one replacement that starts there. Rows that repeat
an ``edit_id`` at one place are one edit.
Edits of unknown documents change nothing. Documents whose ``doc_id`` is null or
not unique are left out when edits are applied. Strings of special tokens
count as these tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tokens import tokenizer_path, word_encoder

# Characters of a leaf, up to the next end of a word.
LEAF_CHARS = 256
_WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")


def leaves(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """``text`` cut into runs of whole words."""
    cuts = [0]
    while found := _WORD_END.search(text, cuts[-1] + leaf_chars):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def sum_tree(counts: np.ndarray) -> np.ndarray:
    """Sums in heap order: node k has the children 2k and 2k + 1, the root is
    node 1 and the leaves fill the second half."""
    half = 1 << max(0, len(counts) - 1).bit_length()
    tree = np.zeros(2 * half, np.int64)
    tree[half:half + len(counts)] = counts
    while half > 1:
        tree[half // 2:half] = tree[half:2 * half].reshape(-1, 2).sum(axis=1)
        half //= 2
    return tree


def _set_leaf(tree: np.ndarray, leaf: int, count: int) -> None:
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _merged(text: str, edits: list[dict]) -> list[tuple[int, int, str]]:
    """(start, end, replacement) in ascending order; edits with at most one
    character between them become one."""
    done: list[tuple[int, int, str]] = []
    for start, here in groupby(sorted(edits, key=lambda e: (e["start"], e["edit_id"])), key=lambda e: e["start"]):
        if start > len(text) or done and start < done[-1][1]:
            continue
        end, new = start, []
        for e in here:
            stop = min(len(text), start + max(0, e["length"]))
            if stop == start or end == start:
                end = max(end, stop)
                new.append(e["replacement"])
        if done and start <= done[-1][1] + 1:
            first, before, put = done.pop()
            done.append((first, end, "".join([put, text[before:start], *new])))
        else:
            done.append((start, end, "".join(new)))
    return done


def edited(text: str, leaf_sizes: np.ndarray, tree: np.ndarray, edits: list[dict], count,
           leaf_chars: int = LEAF_CHARS) -> tuple[str, np.ndarray, np.ndarray, int]:
    """Apply ``edits`` to ``text``. Returns the new text with its leaf sizes and
    tree, and the characters that were encoded again."""
    ends = np.cumsum(leaf_sizes)
    parts = [text[a:b] for a, b in zip(ends - leaf_sizes, ends)]
    leaf_of = lambda at: min(int(np.searchsorted(ends, at, side="right")), len(parts) - 1)
    touched: set[int] = set()
    # From the last edit to the first, so that earlier offsets stay valid.
    for start, end, put in reversed(_merged(text, edits)):
        first, last = leaf_of(max(0, start - 1)), leaf_of(end)
        head = parts[first][:start - int(ends[first] - leaf_sizes[first])]
        tail = parts[last][end - int(ends[last] - leaf_sizes[last]):]
        parts[first:last + 1] = [head + put + tail] + [""] * (last - first)
        touched.update(range(first, last + 1))
    # Leaves that grew long are cut again and those left empty disappear.
    at = sorted(touched)
    fresh = [leaves(parts[leaf], leaf_chars) if parts[leaf] else [] for leaf in at]
    counts = count([leaf for new in fresh for leaf in new])
    if all(len(new) == 1 for new in fresh):
        sizes, tree = leaf_sizes.copy(), tree.copy()
        for leaf, new, tokens in zip(at, fresh, counts):
            sizes[leaf] = len(new[0])
            _set_leaf(tree, leaf, int(tokens))
    else:
        # The number of leaves has changed, so the sums are arranged anew.
        keep = np.ones(len(parts), bool)
        keep[at] = False
        place = np.concatenate([np.flatnonzero(keep), np.repeat(at, [len(new) for new in fresh])]).astype(np.int64)
        order = np.argsort(place, kind="stable")
        sizes = np.concatenate([leaf_sizes[keep], [len(leaf) for new in fresh for leaf in new]]).astype(np.int64)[order]
        half = len(tree) // 2
        known = np.concatenate([tree[half:half + len(parts)][keep], counts])[order]
        sizes, tree = (sizes, sum_tree(known)) if len(sizes) else (np.zeros(1, np.int64), sum_tree(np.zeros(1, np.int64)))
    return "".join(parts), sizes, tree, sum(len(parts[leaf]) for leaf in at)


def build_trees(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """doc_id, n_tokens, leaf_sizes (characters) and token_tree of each text."""
    path = tokenizer_path(tokenizer)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [leaves(text or "", leaf_chars) for text in batch.column(1).to_pylist()]
            counts = word_encoder(path).count([leaf for text in cut for leaf in text])
            per_text = np.split(counts, np.cumsum([len(x) for x in cut])[:-1])
            built = [sum_tree(x) for x in per_text]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(t[1]) for t in built], pa.int64()),
                 pa.array([[len(leaf) for leaf in x] for x in cut], pa.list_(pa.int32())),
                 pa.array(built, pa.list_(pa.int32()))],
                names=["doc_id", "n_tokens", "leaf_sizes", "token_tree"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col), F.col(text_col)).mapInArrow(
        trees, f"doc_id {kind}, n_tokens bigint, leaf_sizes array<int>, token_tree array<int>")


def recount(docs: DataFrame, trees: DataFrame, edits: DataFrame, *, id_col: str = "doc_id",
            text_col: str = "text", tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Apply ``edits`` (doc_id, edit_id, start, length, replacement) to the
    texts whose ``trees`` are kept. Returns for each edited document doc_id,
    text, n_tokens_before, n_tokens, encoded_chars, and the updated leaf_sizes
    and token_tree, which the next edits of these documents start from."""
    path = tokenizer_path(tokenizer)
    # For each place one edit that removes characters, one that changes nothing
    # and all insertions: besides what is inserted, no document gathers more
    # than its text's length allows, however often edits are repeated.
    lengths = (trees.select("doc_id", F.expr("aggregate(leaf_sizes, 0L, (a, x) -> a + x)").alias("chars"))
               .groupBy("doc_id").agg(F.max("chars").alias("chars"), F.count(F.lit(1)).alias("rows")).where("rows = 1").drop("rows"))
    removes = (F.col("length") > 0) & (F.col("start") < F.col("chars"))
    first = (edits.where("start >= 0").dropna(subset=["doc_id", "edit_id", "start", "length", "replacement"])
             .join(lengths, "doc_id")
             .where("start <= chars")
             .groupBy("doc_id", "start", removes.alias("removes"), F.when(~removes & (F.col("replacement") != ""), F.col("edit_id")).alias("inserts"))
             .agg(F.min(F.struct("edit_id", "length", "replacement")).alias("e")))
    per_doc = first.groupBy("doc_id").agg(F.collect_list(F.struct("start", "e.edit_id", "e.length", "e.replacement")).alias("edits"))
    kind = docs.schema[id_col].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_encoder(path).count
        for batch in batches:
            texts, before, encoded, sizes_after, trees_after = [], [], [], [], []
            for row in range(len(batch)):
                text, sizes, tree, changes = (batch.column(c)[row] for c in range(1, 5))
                tree = tree.values.to_numpy().astype(np.int64)
                before.append(int(tree[1]))
                text, sizes, tree, n = edited(text.as_py() or "", sizes.values.to_numpy().astype(np.int64), tree,
                                              changes.as_py(), count, leaf_chars)
                texts.append(text)
                encoded.append(n)
                sizes_after.append(sizes)
                trees_after.append(tree)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array([int(t[1]) for t in trees_after], pa.int64()), pa.array(encoded, pa.int64()),
                 pa.array(sizes_after, pa.list_(pa.int32())), pa.array(trees_after, pa.list_(pa.int32()))],
                names=["doc_id", "text", "n_tokens_before", "n_tokens", "encoded_chars", "leaf_sizes", "token_tree"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .join(trees.select("doc_id", "leaf_sizes", "token_tree"), "doc_id").join(per_doc, "doc_id")
            .mapInArrow(apply, f"doc_id {kind}, text string, n_tokens_before bigint, n_tokens bigint, "
                               "encoded_chars bigint, leaf_sizes array<int>, token_tree array<int>"))
