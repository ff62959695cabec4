"""Near-duplicate embeddings: every pair of one label within a cosine limit.

Cover trees nest the vectors in balls whose radii halve from level to level.
Two trees are walked together, and a pair of nodes is left as soon as their
centres lie farther apart than both radii and the limit allow, so the pairs
found are exact.

The first level is distributed: a bounded number of pivots divides the table
into cells, a row travels only to cells whose covering radius it can reach, and
large cells are dealt into blocks that one task can hold. Each pair of blocks
that may hold links is one group of rows. Where embeddings of a label have no
structure, balls overlap and most blocks must meet; that is the price of an
exact answer.

Equal vectors are compared once and counted as often as they occur. Tasks
return a count for each vector and the links that connect it, never all pairs.

Vectors that are null, zero or hold null or non-finite components link with
nothing, nor do rows without a label; vectors are compared with those of the
same length only. Rows with a null id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.staging import stage
from cardlake.llm.vectors import matrix, unit, usable
from cardlake.operators.graph import connected_components

MIN_COSINE = 0.98
# Vectors that one side of a comparison holds at most, on average.
BLOCK_ROWS = 4096
# Cells of the first level for the whole table, at most.
MAX_PIVOTS = 1024
# Links that a task holds before it joins the groups they connect.
HELD_PAIRS = 1 << 20
# Rounding never cuts off a pair at the very limit.
_SLACK = 1e-9


@dataclass
class Node:
    """A ball of rows around the row ``centre``."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def _apart(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def cover_tree(x: np.ndarray, reach: float, rows: np.ndarray | None = None, scale: float = 2.0) -> Node:
    """The tree over the unit vectors ``x``. Balls within ``reach`` are leaves."""
    rows = np.arange(len(x)) if rows is None else rows
    own = x[rows]
    node = Node(int(rows[0]), float(_apart(own @ own[0]).max()), rows)
    if node.radius > reach and len(rows) > 16:
        left = np.ones(len(rows), bool)
        while left.any():
            near = left & (_apart(own @ own[left.argmax()]) <= scale / 2)
            near[left.argmax()] = True
            node.children.append(cover_tree(x, reach, rows[near], scale / 2))
            left &= ~near
    return node


def near_leaves(x: np.ndarray, y: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of the leaves of ``x`` and ``y`` that may hold links with each other."""
    todo = [(cover_tree(x, reach), cover_tree(y, reach))]
    while todo:
        a, b = todo.pop()
        if not a.children and not b.children:
            yield a.rows, b.rows
            continue
        inner_a, inner_b = a.children or [a], b.children or [b]
        apart = _apart(x[[n.centre for n in inner_a]] @ y[[n.centre for n in inner_b]].T)
        radii = np.add.outer([n.radius for n in inner_a], [n.radius for n in inner_b])
        todo += [(inner_a[i], inner_b[j]) for i, j in np.argwhere(apart <= radii + reach + _SLACK)]


def _united(label: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Labels after joining the groups that ``pairs`` of places connect; a
    group's label is its smallest place."""
    a, b = (label[np.concatenate(side)] for side in zip(*pairs))
    root = np.arange(len(label))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root[label]
        root = lower


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """The links between both sides of a group (a row on side 0 is on both):
    for each vector their number, copies included, and the smallest node it is
    connected with here. Links are counted as they are found and only what
    they connect is kept, so close vectors take no more memory than others."""
    a, b = (rows[rows["side"].isin((0, s))].reset_index(drop=True) for s in (1, 2))
    if a.empty or b.empty:
        return pd.DataFrame({"node": [], "links": [], "linked_to": []}).astype("int64")
    x, y = unit(matrix(a["vector"])), unit(matrix(b["vector"]))
    copies_a, copies_b = a["copies"].to_numpy(float), b["copies"].to_numpy(float)
    nodes, place = np.unique(np.concatenate([a["node"], b["node"]]), return_inverse=True)
    place_a, place_b = place[:len(a)], place[len(a):]
    within = (rows["side"] == 0).all()  # each pair is then found from both ends
    links, label = np.zeros(len(nodes)), np.arange(len(nodes))
    pairs, held = [], 0
    for all_i, j in near_leaves(x, y, math.sqrt(2 - 2 * min_cosine)):
        step = max(1, HELD_PAIRS // len(j))
        for i in (all_i[n:n + step] for n in range(0, len(all_i), step)):
            hits = x[i] @ y[j].T >= min_cosine
            if within:
                hits &= place_a[i][:, None] != place_b[j]
            at_i, at_j = np.nonzero(hits)
            if not len(at_i):
                continue
            links[place_a[i]] += hits @ copies_b[j]
            if not within:
                links[place_b[j]] += copies_a[i] @ hits
            pairs.append((place_a[i[at_i]], place_b[j[at_j]]))
            held += len(at_i)
            if held >= HELD_PAIRS:
                label, pairs, held = _united(label, pairs), [], 0
    if pairs:
        label = _united(label, pairs)
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "linked_to": nodes[label[linked]]})


def _in_cells(distinct: DataFrame, block_rows: int, reach: float) -> DataFrame:
    """Every vector once for each comparison it takes part in: its side, and the
    cells and blocks that meet."""
    chance = F.pmod(F.xxhash64("node"), F.lit(block_rows))
    pivots = distinct.where(chance == 0).orderBy(F.xxhash64("node"), "node").limit(MAX_PIVOTS).toPandas()
    centres: dict[tuple, tuple[np.ndarray, np.ndarray]] = {
        key: (p.index.to_numpy(), unit(matrix(p["vector"]))) for key, p in pivots.groupby(["label", "size"])}

    def nearest_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cell"], batch["distance"] = -1, 2.0
            for key, rows in batch.groupby(["label", "size"]).groups.items():
                if key in centres:
                    numbers, places = centres[key]
                    cosines = unit(matrix(batch.loc[rows, "vector"])) @ places.T
                    batch.loc[rows, "cell"] = numbers[cosines.argmax(axis=1)]
                    batch.loc[rows, "distance"] = _apart(cosines.max(axis=1))
            yield batch

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    placed = stage(distinct.mapInPandas(nearest_pivot, f"{kinds}, cell int, distance double"))
    cells = placed.groupBy("label", "size", "cell").agg(
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"), F.max("distance").alias("radius"))
    known = cells.where("cell >= 0").toPandas().set_index("cell")  # at most one row for each pivot
    reaches = {c: (int(r.blocks), float(r.radius)) for c, r in zip(known.index, known.itertuples())}

    def meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple[int, int, int, int, int, int]] = []
            for key, rows in batch.groupby(["label", "size"], sort=False).indices.items():
                numbers, places = centres.get(key, (np.array([-1]), None))
                part = batch.iloc[rows]
                if places is None:
                    near = np.ones((len(rows), 1), bool)
                else:
                    radii = np.array([reaches.get(c, (0, -9.0))[1] for c in numbers])
                    near = _apart(unit(matrix(part["vector"])) @ places.T) <= radii + reach + _SLACK
                for row, cell, block, blocks, others in zip(rows, part["cell"], part["block"], part["blocks"], near):
                    for other in numbers[others | (numbers == cell)]:
                        for across in range(blocks if other == cell else reaches[other][0]):
                            mine, theirs = (cell, block), (other, across)
                            side = 0 if mine == theirs else 1 if mine < theirs else 2
                            out.append((row, side, *min(mine, theirs), *max(mine, theirs)))
            at, *columns = np.array(out, np.int64).reshape(-1, 6).T
            met = batch.iloc[at][["label", "size", "node", "copies", "vector"]].reset_index(drop=True)
            for name, values in zip(("side", "cell_a", "block_a", "cell_b", "block_b"), columns):
                met[name] = values
            yield met

    dealt = placed.join(cells.drop("radius"), ["label", "size", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks")).cast("int"))
    return dealt.mapInPandas(meetings, f"{kinds_of(distinct, 'label', 'size', 'node', 'copies', 'vector')}, "
                                       "side int, cell_a int, block_a int, cell_b int, block_b int")


def kinds_of(df: DataFrame, *names: str) -> str:
    """The schema of some columns as text."""
    return ", ".join(f"{n} {df.schema[n].dataType.simpleString()}" for n in names)


def near_duplicates(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links (other rows linked directly), component_id (smallest id
    reachable over links) and kept (the row is that one)."""
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("size"), (usable(F.col(vector_col)) & F.col(label_col).isNotNull()).alias("compared"))
    distinct = stage(rows.where("compared").groupBy("label", "size", "vector")
                     .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    met = _in_cells(distinct, block_rows, math.sqrt(2 - 2 * min_cosine))
    found = stage(met.groupBy("label", "size", "cell_a", "block_a", "cell_b", "block_b")
                  .applyInPandas(lambda g: _compare(g, min_cosine), "node bigint, links bigint, linked_to bigint"))
    edges = found.where("node <> linked_to").selectExpr("node AS src", "linked_to AS dst")
    labels = connected_components(vectors.sparkSession, edges).withColumnRenamed("label", "component_id")
    classes = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(labels, "node", "left")
               .select("label", "size", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component_id", "node").alias("component_id")))
    joined = rows.where("compared").join(classes, ["label", "size", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT compared").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
