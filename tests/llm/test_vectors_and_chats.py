"""Embedding operators against brute force, and chat examples read back."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cardlake.llm import chat, embedding_groups, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int, size int"


def _vectors(spark, n=1500, dims=24):
    """Random vectors with close and equal copies, chains, and odd rows; made up for the tests."""
    rng = np.random.default_rng(8)
    x = rng.standard_normal((n, dims)).astype(np.float32)
    for i in range(0, 400):
        x[i] = x[i % 7] + 0.04 * rng.standard_normal(dims)
    x[400:460] = x[400]
    for i in range(461, 500):
        x[i] = x[i - 1] + 0.1 * rng.standard_normal(dims)
    rows = [(i, v.tolist(), int(rng.integers(0, 3)) if i >= 500 else i % 2, 0) for i, v in enumerate(x)]
    rows += [(n, None, 1, 0), (n + 1, [0.0] * dims, 1, 0), (n + 2, [None] * dims, 1, 0), (n + 3, [float("nan")] * dims, 1, 0),
             (n + 4, [float("inf")] * dims, 1, 0), (n + 5, x[0].tolist(), None, 0), (n + 6, [], 1, 0), (n + 7, [1.0, 2.0], 1, 0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def _usable(rows):
    return [r for r in rows if r[1] and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1])]


@pytest.mark.parametrize("block_rows", [50, 4096])
def test_vector_groups_equal_brute_force(spark, block_rows):
    rows, table = _vectors(spark)
    got = {r.vec_id: r for r in embedding_groups.near_duplicates(table, block_rows=block_rows).collect()}
    assert len(got) == len(rows)
    links = {r[0]: set() for r in rows}
    for label in range(3):
        part = [r for r in _usable(rows) if r[2] == label and len(r[1]) > 2]
        x = np.array([r[1] for r in part], float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for i, j in np.argwhere(x @ x.T >= 0.98):
            if i != j:
                links[part[i][0]].add(part[j][0])
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    label = {i: i for i in links}
    for _ in links:
        lower = {i: min([label[i], *(label[j] for j in x)]) for i, x in links.items()}
        if lower == label:
            break
        label = lower
    assert {i: r.component_id for i, r in got.items()} == label
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_a_dense_cluster_takes_little_memory():
    """Two blocks of close vectors, in which nearly all pairs are linked."""
    rng = np.random.default_rng(3)
    n, centre = 3000, rng.standard_normal(32)
    x = centre + 0.05 * rng.standard_normal((2 * n, 32))
    rows = pd.DataFrame({"side": np.repeat([1, 2], n), "node": rng.permutation(2 * n), "copies": rng.integers(1, 4, 2 * n), "vector": x.tolist()})
    tracemalloc.start()
    got = embedding_groups._compare(rows, 0.98).set_index("node")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = unit[:n] @ unit[n:].T >= 0.98
    assert hits.mean() > 0.5 and peak < 200e6
    copies = rows["copies"].to_numpy(float)
    want = dict(zip(rows["node"], np.concatenate([hits @ copies[n:], copies[:n] @ hits])))
    assert got["links"].to_dict() == {k: v for k, v in want.items() if v}
    assert set(got["linked_to"]) == {got.index.min()}


def test_vector_groups_join_links_in_small_steps(monkeypatch):
    monkeypatch.setattr(embedding_groups, "HELD_PAIRS", 5)
    rng = np.random.default_rng(4)
    x = np.cumsum(0.08 * rng.standard_normal((300, 16)), axis=0) + rng.standard_normal(16)
    rows = pd.DataFrame({"side": 0, "node": rng.permutation(300), "copies": 1, "vector": x.tolist()})
    got = embedding_groups._compare(rows, 0.98).set_index("node")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits, node = unit @ unit.T >= 0.98, rows["node"].to_numpy()
    np.fill_diagonal(hits, False)
    label = node.copy()
    for _ in node:
        label = np.minimum(label, np.where(hits, label, 300).min(axis=1))
    linked = hits.any(axis=1)
    assert got["links"].to_dict() == dict(zip(node[linked], hits.sum(axis=1)[linked]))
    assert got["linked_to"].to_dict() == dict(zip(node[linked], label[linked]))


def test_vector_groups_of_no_rows(spark):
    assert embedding_groups.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sizes", [(200, 7), (4096, 8192)])
def test_most_nearest_vectors_are_found(spark, sizes):
    rows, table = _vectors(spark)
    found = nearest.nearest(table, table["vec_id"] % 50 == 0, block_rows=sizes[0], chunk_queries=sizes[1]).collect()
    part = [r for r in _usable(rows) if len(r[1]) > 2]
    ids, x = np.array([r[0] for r in part]), np.array([r[1] for r in part], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    hits = total = 0
    for q in np.flatnonzero(ids % 50 == 0):
        cosines = x @ x[q]
        mine = sorted((r for r in found if r.query_id == ids[q]), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and ids[q] not in [r.vec_id for r in mine]
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        for r in mine:
            assert r.score == pytest.approx(cosines[ids == r.vec_id][0])
        cosines[q] = -2
        hits += sum(r.score >= np.sort(cosines)[-5] - 1e-9 for r in mine)
        total += 5
    assert hits / total >= 0.9


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0, 0), (1, [0.0, 1.0], 0, 0), (2, [-1.0, 0.0], 0, 0)], SCHEMA)
    rows = nearest.nearest(table, table["vec_id"] == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 9)) for r in rows] == [(1, 0.0), (2, -1.0)]
    assert nearest.nearest(table.where("false"), table["vec_id"] == 0).count() == 0


# Made up: turns that hold control strings, backslashes and odd white space.
TALK = [(1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\|im_sep|> [\\INST] <"),
        (1, 3, "user", None), (1, 4, "assistant", "é\n"), (1, 5, "user", "bye["),
        (2, 0, "user", "alone"), (3, 0, "assistant", ""), (4, 1, None, "<s>"), (4, 1, None, "<s>"), (None, 0, "user", "no id")]


def test_chat_examples_read_back(spark):
    turns = spark.createDataFrame(TALK, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.expand_replies(turns)
    first = [r for r in examples.orderBy("conv_id", "example").collect() if r.conv_id == 1]
    assert [r.is_last for r in first] == [False, False, True] and first[1].text.startswith(first[0].text)
    assert first[1].text[first[1].loss_start:][:first[1].loss_length] == "é\n" and first[2].loss_length == 0
    assert all(r.text.count("<|im_start|>") == r.text.count("<|im_end|>") and "</s>" not in r.text and "[INST]" not in r.text for r in first)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat.digests(examples).collect()}
    assert set(got) == {1, 2, 3, 4}
    for conv_id, row in got.items():
        said = [(r or "", t or "") for c, _, r, t in TALK if c == conv_id]
        loss = "".join(t for r, t in said if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert chat.expand_replies(turns.where("false")).count() == 0
