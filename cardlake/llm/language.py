"""Language identification with a string kernel.

Two texts are as similar as the sets of their letter n-grams (one to three
characters, blended) overlap: the presence kernel, normalised by the sizes of
both sets. A bounded sample of labelled texts trains one-versus-rest kernel
ridge regression on Nyström landmarks. The kernel is linear in the presence
of n-grams, so landmarks and regression weights fold into one matrix, and a
batch of texts is scored by one matrix product.

N-grams are hashed into a fixed number of features. Characters other than
letters count as spaces, and letters are lower-cased.

A null text, and one without letters, is ``und`` with score 0. With no
labelled text at all every prediction is ``und``. Of equal scores the first
language in alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 15
LONGEST = 3
# Labelled texts taken for each language, and landmarks among all of them.
TEXTS_PER_LANGUAGE = 500
LANDMARKS = 256
RIDGE = 1e-2
# Texts scored by one matrix product.
BATCH_TEXTS = 128

_SPACE = 32


def _letters(codes: Iterable[int]) -> np.ndarray:
    """For each character its lower-case letter, else a space."""
    lower = lambda char: low if len(low := char.lower()) == 1 else char
    return np.array([ord(lower(char)) if (char := chr(code)).isalpha() else _SPACE for code in codes], np.uint32)


# Those of the basic plane; the few others are looked up in each text.
_LETTERS = _letters(range(1 << 16))


def presence(texts: Sequence[str | None]) -> np.ndarray:
    """A row of 0 and 1 for each text: the features of its n-grams. Texts
    without letters have none."""
    rows = np.zeros((len(texts), FEATURES), bool)
    for row, text in zip(rows, texts):
        codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        beyond = codes >= 1 << 16
        others, at = np.unique(codes[beyond], return_inverse=True)
        codes = _LETTERS[codes & 0xFFFF].astype(np.uint64)
        codes[beyond] = _letters(others)[at]
        # Of a run of spaces only the first counts.
        codes = codes[(codes != _SPACE) | np.append(True, codes[:-1] != _SPACE)[:len(codes)]]
        if not len(codes) or len(codes) == 1 and codes[0] == _SPACE:
            continue
        grams = codes
        for n in range(1, LONGEST + 1):
            if n > 1:
                if len(grams) < 2:
                    break
                grams = grams[:-1] << np.uint64(21) | codes[n - 1:]
            row[grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)] = True
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weight of each feature for each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        names: list[str] = []
        scores = np.zeros(len(texts))
        for at in range(0, len(texts), BATCH_TEXTS):
            found = presence(texts[at:at + BATCH_TEXTS]).astype(np.float32)
            size = found.sum(axis=1)
            if not self.languages:
                names += [UNKNOWN] * len(found)
                continue
            decisions = found @ self.weights / np.sqrt(np.maximum(size, 1))[:, None]
            best = decisions.argmax(axis=1)
            names += [self.languages[b] if n else UNKNOWN for b, n in zip(best, size)]
            scores[at:at + len(found)] = np.where(size > 0, np.clip(decisions.max(axis=1), 0, 1), 0)
        return names, scores


def fit(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Train on at most ``texts_per_language`` texts of each language, the
    same ones in every run. Executors turn whole texts into feature bits, so
    the driver receives a few kilobytes for each of them."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            packed = [np.packbits(presence([t])[0]).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "bits"])

    usable = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("h")))
    # Only ids with small hashes can be among the first of their language, so
    # a few thousand rows are sorted, however large a language is. There is
    # one row of counts for each language, as in the model.
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    small = F.col("h") / F.lit(2.0 ** 64) + 0.5 <= F.lit(4.0 * texts_per_language) / F.col("texts")
    order = Window.partitionBy("lang").orderBy("h", "id")
    ids = (usable.join(F.broadcast(counts), "lang").where(small)
           .withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_language).select("id"))
    sample = (labelled.join(F.broadcast(ids.distinct()), labelled[id_col] == ids["id"], "left_semi")
              .select(F.col(lang_col), F.col(text_col)).mapInArrow(features, "lang string, bits binary").toPandas())
    sample = sample.sort_values(["lang", "bits"], ignore_index=True)
    languages = tuple(sorted(sample["lang"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(-1, FEATURES // 8), axis=1).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1), 1))[:, None]
    # Landmarks are dealt evenly over the sorted sample, so each language has some.
    marks = x[np.unique(np.linspace(0, len(x) - 1, landmarks).astype(int))]
    to_marks = (x @ marks.T).astype(float)
    among = (marks @ marks.T).astype(float)
    # Every language weighs the same, however many texts it has.
    is_lang = sample["lang"].to_numpy()[:, None] == np.array(languages)
    weight = (is_lang / is_lang.sum(axis=0)).sum(axis=1)[:, None] * len(x) / len(languages)
    inner = to_marks.T @ (weight * to_marks) + ridge * len(x) / 100 * among + 1e-6 * np.eye(len(marks))
    alpha = np.linalg.solve(inner, to_marks.T @ (weight * is_lang))
    return LanguageModel(languages, (marks.T @ alpha).astype(np.float32))


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """A struct of the language (``lang``) and the ``score`` of a text column."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return F.pandas_udf(predict, "lang string, score double")(text)


def keep_known(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts in which no language can be told. A model
    that knows no language says nothing about a text, so all with letters stay."""
    def has_letter(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)

    if not model.languages:
        return docs.where(F.pandas_udf(has_letter, "boolean")(F.col(text_col)))
    return docs.where(language_of(model, F.col(text_col))["lang"] != UNKNOWN)
