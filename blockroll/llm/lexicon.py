"""A minimal acyclic transducer from words to sequences of ids.

States that accept the same endings are shared. Each arc carries the number of words that
sort before those behind it, so the sum along a word's path is the word's rank, which
finds its ids. The whole lexicon is a few arrays in one file, which is memory-mapped.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """The file for a lexicon of non-empty words.

    Words are added in order. Once no later word can pass through a state, it is replaced
    by an equal one that exists already, if any.
    """
    known: dict[tuple, int] = {}       # (final, arcs) -> state
    states: list[tuple] = []           # of minimal states: (final, arcs)
    sizes: list[int] = []              # words that each accepts
    path: list[list] = [[False, []]]   # of the last word: [final, arcs], the last arc still open

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in known:
                known[key] = len(states)
                states.append(key)
                sizes.append(final + sum(sizes[to] for _, to in arcs))
            label, _ = path[-1][1][-1]
            path[-1][1][-1] = (label, known[key])

    words, before = sorted(entries), b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        close(shared)
        for label in word[shared:]:
            path[-1][1].append((label, -1))
            path.append([False, []])
        path[-1][0] = True
        before = word
    close(0)
    states.append((False, tuple(path[0][1])))  # the last state is where words start

    arcs, targets, skips, final = [], [], [], []
    for state, (accepts, out) in enumerate(states):
        final.append(accepts)
        passed = int(accepts)
        for label, to in out:
            arcs.append(state << 8 | label)
            targets.append(to)
            skips.append(passed)
            passed += sizes[to]
    lengths = [len(entries[w]) for w in words]
    parts = [np.array(x, dtype=t) for x, t in (
        (arcs, np.int64), (targets, np.int32), (skips, np.int32), (final, np.int32),
        (np.concatenate(([0], np.cumsum(lengths))), np.int32), ([i for w in words for i in entries[w]], np.int32))]
    return np.array([len(p) for p in parts], dtype=np.int64).tobytes() + b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, read through a memory map."""

    def __init__(self, path: str):
        sizes = np.fromfile(path, dtype=np.int64, count=6)
        data, at, parts = np.memmap(path, dtype=np.uint8, mode="r"), 48, []
        for size, kind in zip(sizes.tolist(), (np.int64, *[np.int32] * 5)):
            end = at + size * np.dtype(kind).itemsize
            parts.append(data[at:end].view(kind))
            at = end
        self.arcs, self.targets, self.skips, self.final, self.starts, self.ids = parts

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The rank of each word, or -1 where the lexicon lacks it. All words take their
        n-th step together."""
        state = np.full(len(words), len(self.final) - 1, dtype=np.int64)
        rank = np.zeros(len(words), dtype=np.int64)
        if not len(self.arcs):
            return rank - 1
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        first = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        live, step = np.flatnonzero(size > 0), 0
        state[size == 0] = -1
        while len(live):
            asked = state[live] << 8 | data[first[live] + step]
            arc = np.minimum(np.searchsorted(self.arcs, asked), len(self.arcs) - 1)
            there = self.arcs[arc] == asked
            state[live[~there]] = -1
            live, arc = live[there], arc[there]
            rank[live] += self.skips[arc]
            state[live] = self.targets[arc]
            step += 1
            live = live[size[live] > step]
        return np.where((state >= 0) & (self.final[state] == 1), rank, -1)
