"""Licence notices, the dataset manifest and collocations against plain versions of the same work."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockroll.llm import collocations, licenses, manifest

COLUMNS = "doc_id long, lang string, text string, id long, row string"


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, None, "x") for r in rows], COLUMNS)


# -- licences --------------------------------------------------------------------------

def test_expressions_are_evaluated_by_precedence():
    value = lambda text: licenses.evaluate(text.split())
    assert value("GPL-3.0-only OR MIT AND LicenseRef-own") == (["gpl", "mit", "licenseref-own"], 0.6)
    assert value("( GPL-3.0-only OR MIT ) AND LicenseRef-own")[1] == 0.9
    assert value("gpl-2.0-only with Classpath-exception-2.0") == (["gpl"], 0.3)
    assert value("MIT OR ( ")[0] == value("MIT ) OR GPL")[0] == value("MIT is fine")[0] == ["mit"]
    assert value("") is value("(") is value("OR MIT") is None


def test_notices_and_tags(spark):
    texts = ["© 2020. ALL rights-reserved! all\nrights  reserved all rights", None, "", "éall rights reserved",
             "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) */ cc by-nc 4.0", "cc by. " * 3000,
             "The GNU Lesser General Public License"]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    got = licenses.find_licenses(frame(spark, [(i, "en", t) for i, t in rows])).collect()
    assert len(got) == len(rows) and got[0].asDict() == {**got[-2].asDict(), "doc_id": 0} == got[-1].asDict()
    found = [[(f["label"], f["source"], f["first_word"]) for f in r["found"]] for r in got]
    assert found[0] == [("reserved", "notice", 2), ("reserved", "notice", 5)] and got[0]["n_words"] == 10
    assert found[1] == found[2] == found[3] == [] and got[1]["restriction"] == 0
    assert found[4] == [("mit", "expression", 0), ("gpl", "expression", 0), ("cc-by-nc", "more", 9), ("cc-by", "notice", 9)]
    assert [x[2] for x in found[5]] == list(range(0, 6000, 2))
    assert {x[0] for x in found[6]} == {"lgpl", "gpl"} and got[6]["restriction"] == 0.4
    assert licenses.find_licenses(frame(spark, rows[:0])).count() == 0


# -- manifest --------------------------------------------------------------------------

def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top of a list of nodes, and each node's siblings on the way there."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i // 8 * 8
            paths[k] += "".join(nodes[run:i] + nodes[i + 1:run + 8])
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(leaves):
    """(subroot, root, siblings) by (lang, leaf), for leaves in their order within each lang."""
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    subroots = {g: tree(leaves[g]) for g in langs}
    root, above = tree([subroots[g][0] for g in langs])
    return {(g, leaf): (subroots[g][0], root, path + above[k])
            for k, g in enumerate(langs) for leaf, path in zip(leaves[g], subroots[g][1])}


def proofs(df):
    proven = manifest.prove(df.withColumn("leaf", manifest.leaf(*[F.col(c) for c in ("doc_id", "lang", "text")])), "doc_id", "lang")
    return proven.select("doc_id", "lang", "leaf", "subroot", "root", manifest.siblings(F.col("path")).alias("siblings"),
                         manifest.fold(F.col("leaf"), F.col("path")).alias("folded"),
                         manifest.fold(F.lit(sha("x")), F.col("path")).alias("other")).collect()


@pytest.mark.parametrize("n_langs", [1, 3, 11])
def test_proofs_equal_a_plain_tree(spark, n_langs):
    rng = np.random.default_rng(n_langs)
    sizes = [1, 600, 8, 9, 64, 65, 2, 3, 4, 5, 6][:n_langs]
    ids = rng.permutation([*range(-300, 900), -2**63, 2**63 - 1, 2**40])
    rows, leaves = [], defaultdict(list)
    for k, size in enumerate(sizes):
        lang = f"é{k}" if k else None
        own, ids = sorted(map(int, ids[:size])), ids[size:]
        rows += [(i, lang, "Ab") for i in own]
        leaves[lang] = [sha(f"{len(str(i))}:{i}" + (f"{len(lang.encode())}:{lang}" if lang else "-") + "2:Ab") for i in own]
    want = plain_manifest(leaves)
    got = proofs(frame(spark, rows).repartition(5))
    assert len(got) == len(rows)
    assert {(r["lang"], r["leaf"]): (r["subroot"], r["root"], r["siblings"]) for r in got} == want
    assert all(r["folded"] == r["root"] and r["other"] != r["root"] for r in got)


def test_rows_without_an_id_of_their_own_come_last(spark):
    rows = [(5, "en", "a"), (1, "en", "b"), (1, "en", "c"), (None, "en", None), (None, "en", "d"), (3, "en", ""), (3, "en", "")]
    field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    leaf = {r: sha("".join(map(field, r))) for r in rows}
    rest = sorted({leaf[r] for r in rows if r[0] != 5})
    got = proofs(frame(spark, rows))
    assert len(got) == 7 and {r["leaf"] for r in got} == {*leaf.values()}
    want = plain_manifest({"en": [leaf[rows[0]], *rest]})
    assert {(r["lang"], r["leaf"]): (r["subroot"], r["root"], r["siblings"]) for r in got} == want
    assert proofs(frame(spark, rows[:0])) == []


# -- collocations ----------------------------------------------------------------------

def plain_collocations(rows, top, least):
    counts, n, out = Counter(), Counter(), defaultdict(list)
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    inside = defaultdict(int)
    for (lang, *words), a in counts.items():
        if len(words) == 3 and a >= least:
            for half in (words[:2], words[1:]):
                inside[lang, *half] = max(inside[lang, *half], a)
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least and 100 * inside.get((lang, *words), 0) < 50 * a:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, k, p.decode(), -a, l, r, n[lang], -s)
            for lang, found in out.items() for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("per_group,at_once", [(1_000_000, 1_000_000), (300, 7)])
def test_collocations_equal_plain_counts(spark, monkeypatch, per_group, at_once):
    monkeypatch.setattr(collocations, "SUFFIXES_PER_GROUP", per_group)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(collocations, "EXTENDED_SHARE", 0)
    rng = np.random.default_rng(1)
    words = ["the", "The", "of", "é", "\xa0", "x\x00y", "a.b", "end;", "\t", "new\nyork", "1,2", "zz"]
    rows = [(i, ["en", None, "und"][i % 3], " ".join(rng.choice(words, 60))) for i in range(90)]
    rows += [(None, "en", None), (1, "en", ""), (1, "fr", "one word"), (2, "en", "very common pair " * 500), (2, "en", "a\r\x0bb\x0cc" * 20)]
    for top in (2000, 5):
        got = collocations.collocations(frame(spark, rows).repartition(4), top=top).collect()
        assert len(got) > 8 and {tuple(r) for r in got} == plain_collocations(rows, top, 10)
    assert collocations.collocations(frame(spark, rows[:0])).count() == 0
