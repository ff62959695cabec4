"""Finding toxic texts with a small recurrent network.

A word enters the network as its own embedding beside the mean embedding of its
character sequences, so unseen spellings of known words are told as well. Two
gated recurrent layers read a window of words, one from each end; attention
weighs their states, and the weighted sum gives the window's score. Windows
overlap by half, every one is scored, and a text is as toxic as its most toxic
window.

Training runs in numpy on a bounded sample of labelled texts. Labels belong to
whole texts, so each round learns from the window of each text that scores
highest at the time. Embeddings start from how much more often toxic texts hold
a word or sequence.

Words are runs of letters and digits (all characters beyond ASCII count as
letters) with A-Z lower-cased. A null text is an empty one; a text without words
is scored as a window of fillers. Repeated rows are texts of their own. Without
any labelled text, or with labels of one kind only, all scores are the share of
toxic labels (0 without labels).
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts to learn from at most, and their greatest length in characters.
SAMPLE, SAMPLE_CHARS = 8_000, 20_000
WINDOW, STRIDE = 32, 16
STATES, PARTS = 8, 4
WORD_ROWS, CHAR_ROWS = 1 << 16, 1 << 17
CHAR_SIZES = (3, 5)
# Words that a Python worker remembers before it starts afresh: about 100 MB.
REMEMBERED_WORDS = 250_000
# Windows scored together.
BATCH = 1024
FILLER = b"\n"
# Texts in a step of training, and the least number of steps between two looks
# for the windows that score highest.
ROUND_TEXTS, ROUND_STEPS = 128, 40

_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256))

Network = dict[str, np.ndarray]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_KEPT).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


# ---------------------------------------------------------------- inputs

def character_rows(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the character embeddings for all sequences in each word, one
    word after the other, and where each word's rows begin."""
    marked = [b"<" + w + b">" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    text, ends = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64), np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = ends[owner] - np.arange(len(text))
    rows, owners = [], []
    for size in CHAR_SIZES:
        at = np.flatnonzero(left >= size)
        mixed = np.full(len(at), size, np.uint64)
        for step in range(size):
            mixed = (mixed ^ text[at + step]) * np.uint64(0x9E3779B97F4A7C15)
        rows.append((mixed >> np.uint64(40)).astype(np.int64) % CHAR_ROWS)
        owners.append(owner[at])
    owner = np.concatenate(owners)
    return np.concatenate(rows)[np.argsort(owner, kind="stable")], np.searchsorted(np.sort(owner), np.arange(len(words)))


def word_rows(words: Sequence[bytes]) -> np.ndarray:
    """The row of each word in the word embeddings."""
    import xxhash

    return np.fromiter((xxhash.xxh32_intdigest(w) % WORD_ROWS for w in words), np.int64, len(words))


def _inputs(net: Network, rows: np.ndarray, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    per_word = np.diff(starts, append=len(chars)).astype(np.float32)[:, None]
    return np.hstack([net["words"][rows], np.add.reduceat(net["chars"][chars], starts) / per_word])


# --------------------------------------------------------------- network

def _read(gates: np.ndarray, turn: np.ndarray, order: Sequence[int], trace: dict | None = None) -> np.ndarray:
    """The states (step, window, state) of one layer that reads in ``order``."""
    n = len(turn)
    state, states = np.zeros((gates.shape[1], n), gates.dtype), np.empty((*gates.shape[:2], n), gates.dtype)
    for t in order:
        turned = state @ turn
        both = _sigmoid(gates[t][:, :2 * n] + turned[:, :2 * n])
        keep, reset = both[:, :n], both[:, n:]
        fresh = np.tanh(gates[t][:, 2 * n:] + reset * turned[:, 2 * n:])
        if trace is not None:
            trace[t] = state, keep, reset, fresh, turned[:, 2 * n:]
        state = states[t] = fresh + keep * (state - fresh)
    return states


def _read_back(slopes: np.ndarray, turn: np.ndarray, order: Sequence[int], trace: dict) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of ``turn`` from those of the states."""
    of_gates, of_turn, slope = [None] * len(slopes), np.zeros_like(turn), 0
    for t in reversed(order):
        before, keep, reset, fresh, turned = trace[t]
        slope = slope + slopes[t]
        inner = slope * (1 - keep) * (1 - fresh * fresh)
        gates = [slope * (before - fresh) * keep * (1 - keep), inner * turned * reset * (1 - reset)]
        of_gates[t] = np.hstack([*gates, inner])
        through = np.hstack([*gates, inner * reset])
        of_turn += before.T @ through
        slope = slope * keep + through @ turn.T
    return np.stack(of_gates), of_turn


def _attend(net: Network, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights (step, window), weighted states and scores of windows."""
    weight = np.exp(states @ net["attention"])
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbs->bs", weight, states)
    return weight, pooled, pooled @ net["out"] + net["bias"]


def score_windows(net: Network, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The score (log-odds) of each window, a row of word numbers; ``gates``
    holds each word's part of all gates, first for the layer that reads forwards."""
    half, steps = gates.shape[1] // 2, range(windows.shape[1])
    scores = [np.empty(0, np.float32)]
    for at in range(0, len(windows), BATCH):
        found = gates[windows[at:at + BATCH].T]
        states = [_read(found[:, :, :half], net["turn0"], steps), _read(found[:, :, half:], net["turn1"], steps[::-1])]
        scores.append(_attend(net, np.concatenate(states, axis=2))[2])
    return np.concatenate(scores)


def word_gates(net: Network, words: Sequence[bytes]) -> np.ndarray:
    parts = [np.empty((0, net["gates"].shape[1]), np.float32)]
    for at in range(0, len(words), 20_000):
        some = words[at:at + 20_000]
        parts.append(_inputs(net, word_rows(some), *character_rows(some)) @ net["gates"] + net["shift"])
    return np.concatenate(parts)


def slopes(net: Network, windows: np.ndarray, toxic: np.ndarray, rows: np.ndarray, chars: np.ndarray, starts: np.ndarray) -> Network:
    """The gradient of the mean log-loss of windows of word numbers; ``rows``,
    ``chars`` and ``starts`` are the inputs of the numbered words."""
    inputs = _inputs(net, rows, chars, starts)
    found = (inputs @ net["gates"] + net["shift"])[windows.T]
    half, steps, traces = found.shape[2] // 2, range(windows.shape[1]), ({}, {})
    orders = (steps, steps[::-1])
    states = np.concatenate([_read(found[:, :, i * half:(i + 1) * half], net[f"turn{i}"], orders[i], traces[i]) for i in (0, 1)], axis=2)
    weight, pooled, score = _attend(net, states)

    # A toxic text counts double, as there are few.
    off = ((_sigmoid(score) - toxic) * (1 + toxic) / len(toxic)).astype(found.dtype)
    of_pooled = off[:, None] * net["out"]
    of_weight = np.einsum("tbs,bs->tb", states, of_pooled)
    of_attended = weight * (of_weight - (weight * of_weight).sum(axis=0))
    of_states = weight[:, :, None] * of_pooled + of_attended[:, :, None] * net["attention"]
    result = {"out": pooled.T @ off, "bias": off.sum(keepdims=True), "attention": np.einsum("tb,tbs->s", of_attended, states)}
    n, of_gates = states.shape[2] // 2, []
    for i in (0, 1):
        part, result[f"turn{i}"] = _read_back(of_states[:, :, i * n:(i + 1) * n], net[f"turn{i}"], orders[i], traces[i])
        of_gates.append(part)
    flat = np.concatenate(of_gates, axis=2).reshape(-1, 2 * half)
    of_words = _sums(windows.T.ravel(), flat, len(rows))
    result["gates"], result["shift"] = inputs.T @ of_words, of_words.sum(axis=0)
    of_inputs = of_words @ net["gates"].T
    per_word = np.diff(starts, append=len(chars))
    result["words"] = _sums(rows, of_inputs[:, :PARTS], len(net["words"]))
    result["chars"] = _sums(chars, np.repeat(of_inputs[:, PARTS:] / per_word[:, None], per_word, axis=0), len(net["chars"]))
    return result


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """``values`` added up by their row."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1)


# -------------------------------------------------------------- training

def window_starts(words: int) -> np.ndarray:
    """Where the windows of a text begin; the last one ends with the text."""
    last = max(0, words - WINDOW)
    return np.unique(np.append(np.arange(0, last, STRIDE), last))


def _windows(texts: Sequence[np.ndarray], filler: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of texts of word numbers, and where each text's begin."""
    padded = [np.append(t, np.full(WINDOW - len(t), filler)) if len(t) < WINDOW else t for t in texts]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    starts = [window_starts(n) for n in sizes]
    begin = np.repeat(np.cumsum(sizes) - sizes, [len(s) for s in starts]) + np.concatenate(starts)
    firsts = np.cumsum([0, *[len(s) for s in starts[:-1]]])
    return np.concatenate(padded)[begin[:, None] + np.arange(WINDOW)], firsts


def _leaning(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold each row, as log-odds that shrink
    towards zero for rows with few occurrences."""
    odds = np.log((bad + 0.5) / (bad.sum() + 1)) - np.log((good + 0.5) / (good.sum() + 1))
    return odds * (bad + good) / (bad + good + 5)


def train(texts: Sequence[str | None], labels: Sequence[int], *, rounds: int = 6, seed: int = 1) -> Network:
    """The network learned from texts labelled 1 (toxic) or 0."""
    rng, toxic = np.random.default_rng(seed), np.asarray(labels, np.int64)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    filler = numbers[FILLER]
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64) for words in map(words_of, texts)]
    words = list(numbers)
    rows, (chars, starts) = word_rows(words), character_rows(words)
    per_word = np.diff(starts, append=len(chars))

    def char_rows(some: np.ndarray) -> np.ndarray:
        sizes = per_word[some]
        return chars[np.repeat(starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    small = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = {"words": 0.1 * small(WORD_ROWS, PARTS), "chars": 0.1 * small(CHAR_ROWS, PARTS), "gates": small(2 * PARTS, 6 * STATES),
           "shift": np.zeros(6 * STATES, np.float32), "turn0": small(STATES, 3 * STATES), "turn1": small(STATES, 3 * STATES),
           "attention": np.zeros(2 * STATES, np.float32), "out": small(2 * STATES), "bias": np.zeros(1, np.float32)}
    # In how many texts of either kind each word occurs.
    holding = [np.bincount(np.concatenate([np.unique(t) for t, kind in zip(coded, toxic) if kind == k]), minlength=len(words)) for k in (1, 0)]
    net["words"][:, 0] = _leaning(*(np.bincount(rows, n, WORD_ROWS) for n in holding))
    net["chars"][:, 0] = _leaning(*(np.bincount(chars, np.repeat(n, per_word), CHAR_ROWS) for n in holding))

    windows, firsts = _windows(coded, filler)
    ends = np.append(firsts[1:], len(windows))
    leaning = _inputs(net, rows, chars, starts)[:, [0, PARTS]].sum(axis=1)
    scores = leaning[windows].max(axis=1)
    speed = {k: np.zeros_like(v) for k, v in net.items()}
    spread = {k: np.zeros_like(v) for k, v in net.items()}
    step = 0
    for turn in range(rounds):
        if turn:
            scores = score_windows(net, _inputs(net, rows, chars, starts) @ net["gates"] + net["shift"], windows)
        highest = np.array([a + int(np.argmax(scores[a:b])) for a, b in zip(firsts, ends)])
        passes = -(-ROUND_STEPS * ROUND_TEXTS // len(highest))
        order = np.concatenate([rng.permutation(len(highest)) for _ in range(passes)])
        for at in range(0, len(order), ROUND_TEXTS):
            some = order[at:at + ROUND_TEXTS]
            used, local = np.unique(windows[highest[some]], return_inverse=True)
            sizes = per_word[used]
            step += 1
            rate = 0.01 * 0.8 ** turn * min(1.0, step / 20)
            # Embeddings keep near where they start, or they learn texts by heart.
            for name, slope in slopes(net, local.reshape(-1, WINDOW), toxic[some], rows[used], char_rows(used), np.cumsum(sizes) - sizes).items():
                speed[name] += 0.1 * (slope - speed[name])
                spread[name] += 0.01 * (slope * slope - spread[name])
                net[name] -= ((0.1 * rate if name in ("words", "chars") else rate) * (speed[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample: int = SAMPLE) -> Network:
    """Train on about ``sample`` labelled texts, at most twice as many; a hash
    of the id chooses them. Other labels than 0 and 1 are left out."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    share = min(1.0, sample / max(1, labels.count()))
    some = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(2 * sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.coalesce(F.char_length(text_col), F.lit(0)) <= SAMPLE_CHARS)
    chosen = texts.join(F.broadcast(some), "id").limit(2 * sample).toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    kinds = chosen["label"].to_numpy()
    if len(set(kinds)) < 2:
        return {"share": kinds.mean() if len(kinds) else np.float64(0)}
    return train(chosen["text"].to_pylist(), kinds)


# --------------------------------------------------------------- scoring

class Scorer:
    """Scores texts; remembers the gates of the words it has met."""

    def __init__(self, net: Network):
        self._net = net
        self._forget()

    def _forget(self) -> None:
        self._numbers: defaultdict[bytes, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._filler = self._numbers[FILLER]
        self._gates, self._known = np.empty((1 << 14, len(self._net["shift"])), np.float32), 0

    def _learn(self) -> None:
        total = len(self._numbers)
        fresh = list(islice(reversed(self._numbers), total - self._known))[::-1]
        while len(self._gates) < total:
            self._gates = np.concatenate([self._gates, np.empty_like(self._gates)])
        self._gates[self._known:total] = word_gates(self._net, fresh)
        self._known = total

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        found, waiting, held = [np.empty(0)], [], 0
        for last, text in enumerate(texts, 1):
            words = words_of(text)
            waiting.append(np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words)))
            held += len(words) + WINDOW
            if held > 200_000 or last == len(texts):
                self._learn()
                windows, firsts = _windows(waiting, self._filler)
                found.append(np.maximum.reduceat(score_windows(self._net, self._gates, windows), firsts))
                waiting, held = [], 0
                if self._known > REMEMBERED_WORDS:
                    self._forget()
        return _sigmoid(np.concatenate(found).astype(np.float64))


_scorers: dict[str, Scorer] = {}


def _scorer(name: str, net: Network) -> Scorer:
    """The scorer of this Python worker, kept from task to task."""
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = Scorer(net)
    return _scorers[name]


def score_texts(docs: DataFrame, net: Network, *, text_col: str = "text", columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``columns`` of each row, and ``score``: how likely its text is toxic."""
    if "share" in net:
        return docs.select(*columns, F.lit(float(net["share"])).alias("score"))
    name = uuid.uuid4().hex
    shipped = docs.sparkSession.sparkContext.broadcast(net)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scorer(name, shipped.value).scores(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*columns, "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns, F.col(text_col).alias("scored text")).mapInArrow(scored, f"{kinds}, score double")
