"""Byte-level BPE vocabularies: exact merging of words, and the bytes of tokens."""

from __future__ import annotations

import json

import numpy as np


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others for characters from 256 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_symbols()
        self._inner = np.array([ids[s] for s in symbols])
        self._last = np.array([ids[s + suffix] for s in symbols])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([ids[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        # The merge list by pair: where each pair stands in the list, which is its rank.
        self._keys, self._ranks, self._merged = keys[order], order, merged
        self._ids = ids

    def pieces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many pre-tokens, one after the other, and how many each has.

        All words take their steps together. A step merges each word's pair of lowest rank,
        wherever the word has it; words without a pair of the list are done.
        """
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids, word = self._inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = (np.cumsum(sizes) - 1)[sizes > 0]
        ids[ends] = self._last[data[ends]]
        none, done = len(self._keys), []
        while len(ids):
            pair = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self._keys, pair), none - 1)
            rank = np.where((self._keys[at] == pair) & (word[:-1] == word[1:]), self._ranks[at], none)
            rank = np.append(rank, none)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            live = lowest < none
            if not live.all():
                done.append((word[~live], ids[~live]))
                ids, word, rank, lowest = ids[live], word[live], rank[live], lowest[live]
                if not len(ids):
                    break
            hit = rank == lowest
            # In a run such as "aaa" pairs overlap: every other one counts, from the left.
            place = np.arange(len(hit))
            opens = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - opens) % 2 == 0
            ids = np.where(hit, self._merged[np.minimum(rank, none - 1)], ids)
            kept = ~np.append(False, hit[:-1])
            ids, word = ids[kept], word[kept]
        if not done:
            return np.zeros(0, np.int64), sizes
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(words))

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id; ids that the vocabulary skips are empty."""
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        table = [b""] * (max([*self._ids.values(), *self.special.values()]) + 1)
        for token, i in self._ids.items():
            table[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            table[i] = token.encode()
        return table
