"""A minimal acyclic transducer from words to their places in sorted order.

States with the same continuations are one state, so common beginnings and
endings of words are stored once. Every arc knows how many words come before
those behind it; the sum along a word's way is the word's ordinal.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """arcs: sorted keys, 256 times the state plus the next byte; target and
    before: the state behind each arc, and the words passed over by taking it;
    final: whether a word may end in each state. The last state is the first."""

    arcs: np.ndarray
    target: np.ndarray
    before: np.ndarray
    final: np.ndarray

    def ordinals(self, words: Sequence[bytes]) -> np.ndarray:
        """The place of each word, or -1. All words move on together, byte by byte."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state = np.full(len(words), len(self.final) - 1)
        place = np.zeros(len(words), np.int64)
        moving, depth = np.arange(len(words)), 0
        while len(moving := moving[sizes[moving] > depth]) and len(self.arcs):
            keys = state[moving] << 8 | text[starts[moving] + depth]
            at = np.minimum(np.searchsorted(self.arcs, keys), len(self.arcs) - 1)
            found = self.arcs[at] == keys
            state[moving[~found]] = -1
            moving, at, depth = moving[found], at[found], depth + 1
            state[moving] = self.target[at]
            place[moving] += self.before[at]
        ended = (state >= 0) & (sizes <= depth) & self.final[state]
        return np.where(ended, place, -1)


def build(words: Iterable[bytes]) -> Transducer:
    """The transducer of ``words``, which must be sorted. Repeats count once."""
    states: dict[tuple, int] = {}  # (final, arcs) of each finished state
    open_states: list[list] = [[False, []]]  # along the last word
    last = b""

    def finish(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            state = states.setdefault((final, tuple(arcs)), len(states))
            open_states[-1][1].append((last[len(open_states) - 1], state))

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        finish(shared)
        open_states.extend([False, []] for _ in word[shared:])
        open_states[-1][0], last = True, word
    finish(0)
    final, arcs = open_states[0]
    states[final, tuple(arcs), "first"] = len(states)

    keys, targets, before, words_behind = [], [], [], []
    for state, (final, arcs, *_) in enumerate(states):
        passed = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(passed)
            passed += words_behind[target]
        words_behind.append(passed)
    return Transducer(*(np.array(c, np.int64) for c in (keys, targets, before)), np.array([s[0] for s in states], bool))
