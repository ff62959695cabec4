"""Source divergence against SQL, whitening against a full eigendecomposition,
and toxicity by its gradient and its accuracy on texts it has not seen."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from cardlake.llm import divergence, toxicity, transducer, whitening

DOCS = "doc_id bigint, text string, lang string, source string, term int, n string"


# ------------------------------------------------------------ divergence

def test_transducer_knows_each_words_place():
    rng = np.random.default_rng(3)
    words = sorted({bytes(rng.integers(97, 101, rng.integers(1, 7)).tolist()) for _ in range(3000)} | {"é".encode(), b"x" * 500})
    built = transducer.build(words)
    others = [b"", b"e", b"abcdabcd", b"x" * 499, b"x" * 501, "è".encode()]
    assert built.ordinals(words + others).tolist() == [*range(len(words)), *[-1] * len(others)]
    # One state for each different set of continuations.
    endings = {w[:n]: set() for w in words for n in range(len(w) + 1)}
    for w in words:
        for n in range(len(w) + 1):
            endings[w[:n]].add(w[n:])
    assert len(built.final) == len({frozenset(e) for e in endings.values()})
    assert transducer.build([]).ordinals([b"a", b""]).tolist() == [-1, -1]


def _by_sql(docs: pd.DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs)
    return sorted(connection.execute((Path(divergence.__file__).parent / "source_divergence.sql").read_text()).fetchall())


@pytest.mark.parametrize("sizes", [{}, {"range_terms": 40, "block_terms": 16}])
def test_divergence_equals_sql(spark, root, sizes):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet")
    assert sorted(map(tuple, divergence.audit(docs, **sizes).collect())) == _by_sql(docs.toPandas())


def test_divergence_of_odd_rows(spark, monkeypatch):
    """Made-up texts: nulls, capitals, ties, repeated rows, a source and a language without kept terms."""
    monkeypatch.setattr(divergence, "SLICE_BYTES", 16)
    texts = [None, "", "Same word same WORD É é", "tie_a tie-b tie.c", "zz 12 [] ~ \x7f", "long " * 3000]
    rows = [(i % 50, texts[i % 6], ("en", None, "xx")[min(2, i // 120)], ("a", "b", None)[i % 7 % 3], 1, "") for i in range(250)]
    rows += [(999, "unusual", "en", "lonely", 1, ""), (1000, None, "yy", "one", 1, ""), (1001, "", "yy", "two", 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(map(tuple, divergence.audit(docs).collect()))
    assert got == _by_sql(docs.toPandas())
    assert ("yy", "one", "pair", "two", 0, 1) in got
    assert divergence.audit(docs.limit(0)).count() == 0


# ------------------------------------------------------------- whitening

def _whitened(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, block int, deviation int")
    model = whitening.fit(table, **options)
    return model, {r.vec_id: r for r in whitening.whiten(table, model).collect()}


@pytest.mark.parametrize("spectrum", ["spread", "close", "low rank"])
def test_whitening_equals_a_full_eigendecomposition(spark, spectrum):
    rng = np.random.default_rng(5)
    sizes = {"spread": np.geomspace(100, 0.5, 90), "close": np.linspace(10, 9.9, 90), "low rank": np.append([50, 50, 20], np.zeros(87))}
    x = rng.standard_normal((1200, 90)) * sizes[spectrum]
    odd = [(9001, None), (9002, []), (9003, [1.0]), (9004, [None] * 90), (9005, [float("nan")] * 90), (9006, [1e300] * 90)]
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(x)] + [(0, x[0].tolist(), 0, 0)] + [(i, v, 0, 0) for i, v in odd]
    model, got = _whitened(spark, rows, components=12)
    steps = np.floor(64 * np.vstack([x, x[:1]])).astype(int)
    away = steps - steps.mean(axis=0)
    covariance = away.T @ away / len(steps)
    values = np.linalg.eigvalsh(covariance)[::-1]
    wanted = 3 if spectrum == "low rank" else 12
    assert model.n == len(steps) and set(got) == set(range(1200))
    assert np.allclose(model.variances, values[:wanted], rtol=1e-11)
    assert np.abs(covariance @ model.axes - model.axes * model.variances).max() < 1e-11 * values[0]
    assert model.identity_error < 1e-10 and np.isclose(model.trace, np.trace(covariance))
    sums = steps.sum(axis=0)
    for i in (0, 7, 1199):
        assert got[i].deviation == Decimal(sum(int(v) ** 2 for v in len(steps) * steps[i] - sums))
        assert np.allclose(got[i].whitened, away[i] @ model.axes / np.sqrt(model.variances), atol=1e-9)


def test_whitening_of_few_or_equal_vectors(spark):
    assert _whitened(spark, [(1, None, 0, 0)])[1] == {}
    model, got = _whitened(spark, [(i, [1.0, 2.0], 0, 0) for i in range(5)])
    assert len(model.variances) == 0 and len(got) == 5 and got[0].whitened == [] and got[0].deviation == 0
    model, got = _whitened(spark, [(1, [2.0 ** 39, 0.0], 0, 0), (2, [-2.0 ** 39, 0.0], 0, 0)])
    assert got[1].deviation == 2 ** 92 and np.isclose(abs(got[1].whitened[0]), 1)


# -------------------------------------------------------------- toxicity

def test_gradient_of_the_network(monkeypatch):
    monkeypatch.setattr(toxicity, "WORD_ROWS", 50)
    monkeypatch.setattr(toxicity, "CHAR_ROWS", 70)
    rng = np.random.default_rng(2)
    n, parts = toxicity.STATES, toxicity.PARTS
    shapes = {"words": (50, parts), "chars": (70, parts), "gates": (2 * parts, 6 * n), "shift": (6 * n,), "turn0": (n, 3 * n),
              "turn1": (n, 3 * n), "attention": (2 * n,), "out": (2 * n,), "bias": (1,)}
    net = {k: rng.standard_normal(s) * 0.5 for k, s in shapes.items()}
    words = [b"one", b"two", b"three", b"a"]
    inputs = toxicity.word_rows(words), *toxicity.character_rows(words)
    windows, toxic = rng.integers(0, 4, (6, 9)), np.array([1, 0, 0, 1, 0, 1])

    def loss() -> float:
        gates = toxicity._inputs(net, *inputs) @ net["gates"] + net["shift"]
        odds = toxicity.score_windows(net, gates, windows)
        return float(((1 + toxic) * (np.logaddexp(0, odds) - toxic * odds)).mean())

    found = toxicity.slopes(net, windows, toxic, *inputs)
    for name, values in net.items():
        for place in map(tuple, np.argwhere(np.abs(found[name]) > 1e-4)[:4]):
            at, values[place] = values[place], values[place] + 1e-5
            above, values[place] = loss(), at - 1e-5
            slope, values[place] = (above - loss()) / 2e-5, at
            assert slope == pytest.approx(found[name][place], rel=1e-3, abs=1e-6)


@pytest.fixture(scope="module")
def network(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").where("doc_id % 5 <> 0")
    return toxicity.fit(docs, spark.read.parquet(f"{root}/sf0.1/labels.parquet"))


def test_toxicity_of_unseen_texts(spark, root, network):
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").where("doc_id % 5 = 0")
    found = (toxicity.score_texts(docs, network).join(spark.read.parquet(f"{root}/sf0.1/labels.parquet"), "doc_id")
             .selectExpr("score >= 0.5 AS caught", "toxic = 1 AS toxic").toPandas())
    right = (found.caught & found.toxic).sum()
    assert (found.caught == found.toxic).mean() > 0.95
    assert right / found.toxic.sum() > 0.7 and right / found.caught.sum() > 0.85


def test_toxicity_reads_whole_texts_and_odd_rows(spark, root, network):
    """Made-up insults; one stands far behind the beginning of a long text."""
    clean = spark.read.parquet(f"{root}/sf0.1/documents.parquet").where("lang = 'en' AND n_chars BETWEEN 3000 AND 4000")
    clean = clean.join(spark.read.parquet(f"{root}/sf0.1/labels.parquet").where("toxic = 0"), "doc_id").orderBy("doc_id").first().text
    insults = " stupid idiot, worthless scum! pathetic loser "
    texts = [None, "", " .,; ", "word", clean, clean * 20, clean * 20 + insults + clean, insults, insults, "x" * 200_000]
    rows = [(min(i, 8), t, "s") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    scored = sorted(toxicity.score_texts(table, network).collect())
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert [r.score >= 0.5 for r in scored if r.doc_id < 8] == [False] * 6 + [True] * 2
    assert toxicity.score_texts(table.limit(0), network).count() == 0


def test_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    for labels, share in (([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, None), (2, 0)], 0.0)):
        net = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r.score for r in toxicity.score_texts(docs, net).collect()] == [share] * 2
