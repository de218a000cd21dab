"""Near-duplicate documents by SimHash, with pigeonring filtering.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles'
hashes have it. Two fingerprints are linked at up to ``max_distance`` differing bits.

Cut into max_distance + 1 segments in a ring, a linked pair has a segment from which every
run of k consecutive segments differs in fewer than k bits in all. So the first segment
agrees exactly, the first two differ in one bit at most, and so on. One side is keyed by the
bits of such a chain, the other by every variant within its budgets; only pairs that meet
are compared in full. A chain of two segments spans about 26 bits; where many fingerprints
share those, the chain is extended by a third segment, to about 39 bits. A family of near copies
may crowd even there. Its members aren't compared with each other: each is listed under the
values that lie half of max_distance away at most, and all under one value are linked to the
smallest of them. Two fingerprints within max_distance always meet at a value between them, so
no link between groups is lost, and the work grows with the members, not with their pairs.

Copies share one fingerprint and are merged before any pair is formed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.llm.common import free_name, with_row_id
from blockroll.operators.components import components
from blockroll.sources.sinks import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_AT_ONCE = 200_000
# Distinct fingerprints that may share a chain before it is extended by a segment.
CROWD = 1000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    joined = (b" ".join([b"%b"] * size)).__mod__
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, SHINGLES_AT_ONCE):
        end = min(count, at + SHINGLES_AT_ONCE)
        shingles = zip(*[words[at + k:end + k] for k in range(size)])
        hashes = np.fromiter((digest(joined(s), HASH_SEED) for s in shingles), dtype="<u8", count=end - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function from text to fingerprint."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    n = max_distance + 1
    edges = [round(64 * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def chain_keys(max_distance: int, length: int, variants: bool) -> list[tuple[int, int, int]]:
    """(start, mask, flip) for chains of ``length`` segments: the chain's bits of a
    fingerprint, with the bits of ``flip`` changed. Without ``variants``, flip is 0."""
    ring = _segments(max_distance)
    keys = []
    for start in range(len(ring)):
        chain = [ring[(start + k) % len(ring)] for k in range(length)]
        mask = sum(((1 << width) - 1) << bit for bit, width in chain)
        flips = {0}
        if variants:
            # Within segment k (from 0) up to k bits have changed in all since the start.
            for k, (bit, width) in enumerate(chain):
                for _ in range(k):
                    flips |= {f | 1 << b for f in flips if f.bit_count() < k for b in range(bit, bit + width)}
        keys += [(start, _signed(mask), _signed(f)) for f in sorted(flips)]
    return keys


def _keyed(prints: DataFrame, name: str, max_distance: int, length: int, variants: bool) -> DataFrame:
    """``prints`` (fp) by the keys of its chains: name, start, key, and the key of the
    chain that is one segment shorter."""
    shorter = {start: mask for start, mask, _ in chain_keys(max_distance, length - 1, False)}
    keys = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(mask).alias("mask"), F.lit(flip).alias("flip"),
                              F.lit(shorter[start]).alias("shorter"))
                     for start, mask, flip in chain_keys(max_distance, length, variants)])
    changed = F.col("fp").bitwiseXOR(F.col("k.flip"))
    return (prints.select("fp", F.explode(keys).alias("k"))
            .select(F.col("fp").alias(name), F.col("k.start").alias("start"),
                    changed.bitwiseAND(F.col("k.mask")).alias("key"),
                    changed.bitwiseAND(F.col("k.shorter")).alias("shorter")))


def _family_links(members: DataFrame, max_distance: int, length: int) -> DataFrame:
    """Links (a, b) that connect the fingerprints in ``members`` (b, start, key), which crowd in
    their chains, as all links of up to ``max_distance`` bits would.

    A value has at most a few thousand fingerprints near it, however large the family is.
    """
    near, far = max_distance // 2, -(-max_distance // 2)
    masks = {start: mask for start, mask, _ in chain_keys(max_distance, length, False)}
    # What may change outside the chain.
    steps = [(start, mask, _signed(sum(1 << b for b in bits)), n) for start, mask in masks.items() for n in range(far + 1)
             for bits in itertools.combinations([b for b in range(64) if not mask >> b & 1], n)]
    steps = F.broadcast(members.sparkSession.createDataFrame(steps, "start int, mask long, flip long, n int"))
    value = F.col("key").bitwiseOR(F.col("b").bitwiseAND(F.bitwise_not("mask"))).bitwiseXOR(F.col("flip"))
    listed = (members.join(steps, "start").select("b", value.alias("value"))
              .withColumn("bits", F.bit_count(F.col("b").bitwiseXOR(F.col("value")))).where(F.col("bits") <= far))
    met = (listed.groupBy("value").agg(F.min(F.when(F.col("bits") <= near, F.col("b"))).alias("a"), F.collect_set("b").alias("all"))
           .where((F.size("all") > 1) & F.col("a").isNotNull()))
    return met.select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``prints`` (fp) that differ in up to
    ``max_distance`` bits.

    There is each such pair at least once, except in families where more than ``crowd``
    fingerprints share a chain of three segments: there are enough pairs to connect the same ones.
    """
    if max_distance == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    pairs, crowded = None, None
    last = min(3, max(2, max_distance))
    for length in range(min(2, max_distance + 1), last + 1):
        exact = _keyed(prints, "a", max_distance, length, False)
        probes = _keyed(prints, "b", max_distance, length, True)
        if crowded is not None:
            inside = crowded.select("start", F.col("key").alias("shorter"))
            exact, probes = (x.join(inside, ["start", "shorter"], "left_semi") for x in (exact, probes))
        crowded = stored(exact.groupBy("start", "key").count().where(F.col("count") > crowd).select("start", "key"))
        some = not crowded.isEmpty()
        if some:
            exact = exact.join(crowded, ["start", "key"], "left_anti")
        # Neither side has a bound, and both look smaller to the planner than they are.
        met = (exact.drop("shorter").join(probes.drop("shorter").hint("merge"), ["start", "key"])
               .where((F.col("a") != F.col("b"))
                      & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
               .select("a", "b"))
        pairs = met if pairs is None else pairs.union(met)
        if not some:
            return pairs
    return pairs.union(_family_links(probes.join(crowded, ["start", "key"], "left_semi"), max_distance, last))


def group_prints(signed: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """For rows (id, fp): each distinct fp with ``component_id``, the smallest id that its
    links reach (null if all of those ids are null)."""
    prints = stored(signed.groupBy("fp").agg(F.min("id").alias("id")))
    roots = components(linked_fingerprints(prints.select("fp"), max_distance, crowd))
    rooted = (prints.join(roots, prints["fp"] == roots["node"], "left")
              .select("fp", "id", F.coalesce("root", "fp").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(lowest, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits) and component_id.

    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    signed = stored(docs.select(F.col(id_column).cast("long").alias("id"),
                                fingerprints(shingle_words)(F.col(text)).alias("fp")))
    return (signed.join(group_prints(signed, max_distance), "fp")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, one row for each group.

    All columns are kept. A null id ranks last; among rows with one id, any one stays.
    """
    row = free_name(docs, "row")
    numbered = stored(with_row_id(docs, row))
    signed = stored(numbered.select(F.col(row).alias("row"), F.col(id_column).cast("long").alias("own"),
                                    fingerprints()(F.col(text)).alias("fp")))
    # Rows themselves are the nodes here, so that one row is kept where ids are null or repeat.
    groups = group_prints(signed.select(F.col("row").alias("id"), "fp"))
    best = F.min(F.struct(F.coalesce("own", F.lit(2**63 - 1)), "row")).alias("best")
    firsts = signed.groupBy("fp").agg(best).join(groups, "fp")
    kept = firsts.groupBy("component_id").agg(F.min("best").alias("best")).select(F.col("best.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
