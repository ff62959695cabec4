"""Fast encoding of whole texts with a tokenizer that drops white space.

For such a tokenizer the ids of a text are the ids of its white-space
separated words, one after the other. :class:`WordEncoder` therefore encodes
every distinct word once per Python worker and looks the others up, which is
several times faster than encoding each text from scratch and gives the same
ids (the tests compare both).
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"
# Words remembered by one Python worker before it starts afresh; bounds memory
# at about 150 MB and has no influence on the ids.
REMEMBERED_WORDS = 750_000
# Characters looked up at once.
CHUNK_CHARS = 2_000_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Words(dict):
    """Word to its number; unseen words get the next number and are noted."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.fresh.append(word)
        return n


class WordEncoder:
    """Token ids of texts. Strings of special tokens in a text give these tokens,
    as they do in the tokenizers library, unless ``special_as_text`` is set: they
    then count as ordinary text."""

    def __init__(self, path: str, remembered_words: int = REMEMBERED_WORDS, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._special = [] if special_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary: int = self._tokenizer.get_vocab_size()
        self._marks = {m.encode(): self._plain(m) for m in ".,;:!?|"}
        # A word of its own that separates the words encoded together.
        self._mark = self._plain("\x00")[0]
        self._remembered = remembered_words
        self._forget()

    def _forget(self) -> None:
        self._words = _Words()
        self._ids = np.empty(1 << 16, np.uint32)
        self._start = np.zeros(1 << 16, np.int64)
        self._filled = 0

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _fresh_ids(self, words: list[bytes]) -> list[Sequence[int]]:
        """The ids of words met for the first time."""
        ids: list[Sequence[int]] = [()] * len(words)
        rest: list[int] = []
        for n, word in enumerate(words):
            # The tokenizer keeps letters together, apart from a mark behind
            # them, and takes lower-case ASCII as it is; its model can encode
            # such words directly.
            mark = self._marks.get(word[-1:], [])
            letters = word[:-1] if mark else word
            if letters.isalpha() and letters.islower():
                ids[n] = [t.id for t in self._tokenizer.model.tokenize(letters.decode())] + mark
            else:
                rest.append(n)
        for at in range(0, len(rest), 200):
            part = rest[at:at + 200]
            if any(b"\x00" in words[n] for n in part):
                for n in part:
                    ids[n] = self._plain(words[n].decode())
                continue
            found, start = self._plain(b" \x00 ".join([words[n] for n in part]).decode() + " \x00"), 0
            for n in part:
                end = found.index(self._mark, start)
                ids[n], start = found[start:end], end + 1
        return ids

    def _learn(self) -> None:
        fresh, self._words.fresh = self._words.fresh, []
        ids = self._fresh_ids(fresh)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        first, end = len(self._words) - len(fresh), self._filled + int(sizes.sum())
        while end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while len(self._words) >= len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        self._ids[self._filled:end] = np.fromiter(chain.from_iterable(ids), np.uint32, end - self._filled)
        self._start[first + 1:len(self._words) + 1] = self._filled + np.cumsum(sizes)
        self._filled = end

    def _split(self, text: str) -> list[bytes]:
        """The words of a text. Lower-casing merges words that the tokenizer
        treats alike; only for ASCII texts is it certain to change nothing else,
        and it must not make special tokens of other strings."""
        if text.isascii():
            lower = text.lower()
            if not any(token in lower for token in self._special):
                text = lower
        return text.encode().split()

    def _numbers(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, one after the other, and words per text."""
        if len(self._words) > self._remembered:
            self._forget()
        found = []
        for text in texts:
            words = self._split(text or "")
            found.append(np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))
        if self._words.fresh:
            self._learn()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.concatenate(found) if found else np.empty(0, np.int64), sizes

    def _chunks(self, texts: Sequence[str | None]) -> Iterator[Sequence[str | None]]:
        first = chars = 0
        for n, text in enumerate(texts):
            chars += len(text or "")
            if chars >= CHUNK_CHARS:
                yield texts[first:n + 1]
                first, chars = n + 1, 0
        if first < len(texts):
            yield texts[first:]

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text; a null text has none."""
        for chunk in self._chunks(texts):
            words, per_text = self._numbers(chunk)
            starts = self._start[words]
            sizes = self._start[words + 1] - starts
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids = self._ids[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]
            cuts = np.concatenate([[0], ends])[np.cumsum(per_text)]
            yield from np.split(ids, cuts[:-1])

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """The number of ids of each text."""
        counts = [np.empty(0, np.int64)]
        for chunk in self._chunks(texts):
            words, per_text = self._numbers(chunk)
            total = np.concatenate([[0], np.cumsum(self._start[words + 1] - self._start[words])])
            counts.append(np.diff(total[np.cumsum(per_text)], prepend=0))
        return np.concatenate(counts)


@lru_cache(maxsize=1)
def word_encoder(path: str, remembered_words: int = REMEMBERED_WORDS, special_as_text: bool = False) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(path, remembered_words, special_as_text)
