"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one pass over a
text's words. Behind a tag such as ``SPDX-License-Identifier:`` stands an expression, which a
shunting-yard parser evaluates: of licences joined by ``or`` the least restrictive counts, of
those joined by ``and`` the most restrictive, and an exception after ``with`` halves a licence's
restriction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.llm.common import text_slices

# What a notice says, in words, and the licence it names.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MORE_PHRASES = {
    "mit license": "mit", "permission is hereby granted free of charge": "mit",
    "apache license": "apache", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "public domain": "public-domain", "cc0": "cc0",
    "creative commons zero": "cc0", "creative commons attribution": "cc-by", "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
}
# Tags that are followed by a colon and a licence expression.
TAGS = ("spdx license identifier", "license expression")
# How far each licence restricts the use of a text, from 0 (free) to 1 (none allowed).
RESTRICTION = {"public-domain": 0.0, "cc0": 0.0, "mit": 0.1, "bsd": 0.1, "apache": 0.1, "cc-by": 0.2, "mpl": 0.4,
               "lgpl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.8, "reserved": 1.0}
UNKNOWN_RESTRICTION = 0.9
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

WORD = re.compile(rb"[^ ]+")
COLON = re.compile(rb"[\"']?[ \t]*[:=]")
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9.+:-]+)")
FOUND = ("array<struct<label: string, source: string, first_word: int, n_words: int, restriction: double>>")
FOUND_TYPE = pa.list_(pa.struct([("label", pa.string()), ("source", pa.string()), ("first_word", pa.int32()),
                                 ("n_words", pa.int32()), ("restriction", pa.float64())]))


def license_family(identifier: str) -> str:
    """The licence that an identifier such as ``GPL-2.0-or-later`` belongs to, else the
    identifier in lower case."""
    low = identifier.lower()
    families = [f for f in RESTRICTION if low == f or low.startswith(f + "-")]
    return max(families, key=len, default=low)


def evaluate(tokens: list[str]) -> tuple[list[str], float] | None:
    """The licences of an expression and its restriction; None if it names no licence.

    Reading stops at the first token that can't continue the expression; brackets that
    aren't closed end there.
    """
    values: list[tuple[list[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (labels, level), (first, least) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":  # what follows is the name of an exception
            values.append((first, least / 2))
        else:
            values.append((first + labels, (min if operator == "or" else max)(least, level)))

    operand = True  # whether a licence comes next, or an operator
    for token in tokens:
        low = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and low not in PRECEDENCE:
            family = license_family(token)
            values.append(([family], RESTRICTION.get(family, UNKNOWN_RESTRICTION)))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and low in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[low]:
                apply()
            waiting.append(low)
            operand = True
        else:
            break
    while waiting and operand:  # brackets that nothing follows go, and the operator before them
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


def _automaton() -> ahocorasick.Automaton:
    phrases = ahocorasick.Automaton()
    for source, known in (("notice", PHRASES), ("more", MORE_PHRASES), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in known.items():
            phrases.add_word(f" {phrase} ", (source, label, len(phrase.split()), len(phrase) + 2))
    phrases.make_automaton()
    return phrases


def _plain() -> bytes:
    """Each byte's part in a word: letters in lower case, digits and bytes over 127; else a space."""
    return bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _expression(text: bytes, after: int) -> tuple[list[str], float] | None:
    """What the expression behind a tag says that ends at byte ``after``."""
    colon, tokens = COLON.match(text, after), []
    at = colon.end() if colon else len(text)
    while m := TOKEN.match(text, at):
        token, at = m[1].decode(), m.end()
        tokens.append(token.rstrip(".:") or token)
        if token != tokens[-1]:  # a full stop ends the expression
            break
    return evaluate(tokens)


def _found(phrases: ahocorasick.Automaton, text: bytes, plain: bytes, words: list[bytes]) -> list[dict]:
    """All notices and expressions of a text, by their first word."""
    line = " " + b" ".join(words).decode("latin-1") + " "  # one character for each byte
    places = sorted(((end + 1 - hit[3], -hit[2], *hit[:2]) for end, hit in phrases.iter(line)), key=lambda p: p[:2])
    out, word, at, covered, ends = [], 0, 0, 0, None
    for start, size, source, label in places:
        word, at, size = word + line.count(" ", at, start), start, -size
        place = {"first_word": word, "n_words": size}
        if source == "tag":
            ends = ends or [m.end() for m in WORD.finditer(plain)]
            labels, level = _expression(text, ends[word + size - 1]) or ((), 0.0)
            out += [{"label": x, "source": "expression", **place, "restriction": level} for x in dict.fromkeys(labels)]
            continue
        # "Lesser general public license" isn't also the stricter "general public license".
        inside, covered = word + size <= covered, max(covered, word + size)
        out.append({"label": label, "source": source, **place, "restriction": None if inside else RESTRICTION[label]})
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases, table = _automaton(), _plain()
    for part, texts in text_slices(batches, "text"):
        sizes, found = [], []
        for text in texts:
            data = text.encode()
            plain = data.translate(table)
            words = plain.split()
            sizes.append(len(words))
            found.append(_found(phrases, data, plain, words))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(found, FOUND_TYPE)],
                                         names=["id", "n_words", "found"])


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_words, ``found`` and ``restriction``.

    ``found`` lists each notice and each licence of an expression: label, source (notice, more or
    expression), first_word (from 0), n_words and restriction. A notice inside a longer one has
    no restriction of its own. The text's restriction is the greatest of them, 0 without any.

    Words are runs of ASCII letters, digits and all characters beyond ASCII. Null and empty
    texts have no words and no notices. Rows are judged one by one, so ids may be null or
    repeat, and an empty table gives an empty one. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    scanned = rows.mapInArrow(_scan, f"id long, n_words long, found {FOUND}")
    return scanned.select(F.col("id").alias(id_column), "n_words", "found",
                          F.coalesce(F.array_max("found.restriction"), F.lit(0.0)).alias("restriction"))
