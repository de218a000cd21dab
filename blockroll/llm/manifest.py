"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs.

A row's leaf is the digest of its columns. The leaves of a group (a language, say) stand in the order
of their ids; while a group has more than one node, every eight neighbours become their
digest. The last node is the group's subroot, and the subroots give the root in the same way.

No leaf is sorted. The ids of a group form a bitmap, kept as 64-bit words of which the empty
ones are left out. A popcount directory says how many ids stand before each word, so the
directory's entry and the bits below an id in its word give the place of its leaf. Places key the
slots of small arrays, in which two levels of the tree are reduced at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockroll.llm.common import free_name
from blockroll.operators.joins import broadcast_if_small
from blockroll.sources.sinks import stored

WORD_BITS = 6       # an id's place in its bitmap word
PAGE_BITS = 20      # entries of the directory that one entry of the next level sums up
RUN_BITS = 3        # eight neighbours become one node
ARRAY_BITS = 2 * RUN_BITS
STEP = "struct<left: string, right: string>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def field(value: Column) -> Column:
    """A value in a leaf: its length in bytes, a colon and the value as text, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*columns: Column) -> Column:
    """The digest of a row with these values."""
    return digest(F.concat(*[field(c) for c in columns]))


def fold(leaf_: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf_, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def siblings(path: Column) -> Column:
    """All siblings on a path, level by level, as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


# -- places ----------------------------------------------------------------------------

def _bitmaps(rows: DataFrame) -> DataFrame:
    """The bitmap words of each group: their bits, and how many rows set them."""
    bit = F.expr(f"shiftleft(1L, cast(key & {(1 << WORD_BITS) - 1} as int))")
    return rows.groupBy("group", "shelf", F.shiftright("key", WORD_BITS).alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.count("*").alias("n_rows"))


def _directory(entries: DataFrame, levels: int = 2) -> DataFrame:
    """Adds ``before``, the sum of ``n`` over the group's entries that stand before each one.

    Entries are summed up by pages and the pages ranked first, so no window holds more than a
    page, whatever range the ids have.
    """
    running = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not levels:
        return entries.withColumn("before", running(Window.partitionBy("group").orderBy("shelf", "word")))
    paged = entries.withColumn("page", F.shiftright("word", PAGE_BITS))
    pages = _directory(paged.groupBy("group", "shelf", F.col("page").alias("word")).agg(F.sum("n").alias("n")),
                       levels - 1).select("group", "shelf", F.col("word").alias("page"), F.col("before").alias("base"))
    inside = running(Window.partitionBy("group", "shelf", "page").orderBy("word"))
    return (paged.withColumn("inside", inside).join(pages, ["group", "shelf", "page"])
            .withColumn("before", F.col("base") + F.col("inside")).drop("page", "base", "inside"))


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (group, id, leaf and others) with ``at``, the place of each leaf in its group,
    and each group's number of leaves (group, n_leaves)."""
    by_digest = F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long")
    rows = leaves.withColumn("shelf", F.col("id").isNull().cast("int")).withColumn("key", F.coalesce("id", by_digest))
    words = stored(_bitmaps(rows))
    crowded = words.where("shelf = 0 and n_rows > bit_count(bits)").select("group", "shelf", "word")
    if not crowded.isEmpty():
        word = rows.withColumn("word", F.shiftright("key", WORD_BITS))
        shared = stored(word.join(crowded, ["group", "shelf", "word"], "left_semi").groupBy("group", "id")
                        .agg(F.count("*").alias("n")).where("n > 1").select("group", "id", F.lit(1).alias("again")))
        rows = (rows.join(shared, ["group", "id"], "left")
                .withColumn("key", F.when(F.col("again") == 1, by_digest).otherwise(F.col("key")))
                .withColumn("shelf", F.coalesce("again", "shelf")).drop("again"))
        words = stored(_bitmaps(rows))
    entries = stored(_directory(words.withColumn("n", F.bit_count("bits").cast("long"))))
    below = F.expr(f"bit_count(bits & ~shiftleft(-1L, cast(key & {(1 << WORD_BITS) - 1} as int)))")
    placed = (rows.withColumn("word", F.shiftright("key", WORD_BITS))
              .join(entries.select("group", "shelf", "word", "bits", "before"), ["group", "shelf", "word"])
              .withColumn("at", F.col("before") + below).drop("shelf", "key", "word", "bits", "before"))
    return placed, entries.groupBy("group").agg(F.sum("n").alias("n_leaves"))


# -- the tree --------------------------------------------------------------------------

def _levels(n: Column) -> Column:
    """Levels above n leaves: the least number with 8**levels >= n."""
    return F.when(n <= 1, 0).otherwise(F.ceil(F.length(F.bin(n - 1)) / RUN_BITS)).cast("int")


def _run(slot: Column) -> Column:
    return F.shiftright(slot, RUN_BITS)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["node"]), "")


def _step(nodes: Column, own: Column) -> Column:
    """The siblings of a node among ``nodes``, those before it and those after it."""
    return F.array(F.struct(_joined(F.filter(nodes, lambda x: x < own)).alias("left"),
                            _joined(F.filter(nodes, lambda x: x > own)).alias("right")))


def _proven(members: DataFrame, steps: int) -> DataFrame:
    """``members`` (group, at, node, levels and others) with ``path``, their siblings up to the
    top of the group, and ``top``. Each step reduces up to two of the group's levels."""
    none = F.array().cast(f"array<{STEP}>")
    if not steps:
        return members.withColumn("path", none).withColumn("top", F.col("node"))
    members = stored(members)
    slot = F.col("at").bitwiseAND((1 << ARRAY_BITS) - 1).cast("int")
    array_of = F.shiftright("at", ARRAY_BITS)
    arrays = (members.groupBy("group", array_of.alias("at"))
              .agg(F.array_sort(F.collect_set(F.struct(slot.alias("slot"), "node"))).alias("slots"),
                   F.max("levels").alias("here")))
    run_numbers = F.array_distinct(F.transform("slots", lambda x: _run(x["slot"])))
    runs = F.transform(run_numbers, lambda r: F.struct(
        r.alias("slot"), digest(_joined(F.filter("slots", lambda x: _run(x["slot"]) == r))).alias("node")))
    arrays = arrays.withColumn("runs", runs).withColumn("node", (
        F.when(F.col("here") <= 0, F.col("slots")[0]["node"]).when(F.col("here") == 1, F.col("runs")[0]["node"])
        .otherwise(digest(_joined(F.col("runs"))))))
    above = _proven(arrays.select("group", "at", "node", (F.col("here") - 2).alias("levels"),
                                  F.struct("slots", "runs", "here").alias(f"array_{steps}")), steps - 1)
    above = above.select("group", F.col("at").alias("array_at"), F.col(f"array_{steps}").alias("array"),
                         F.col("path").alias("above"), "top")
    array = F.col("array")
    own = F.struct(slot.alias("slot"), "node")
    run = F.filter(array["slots"], lambda x: _run(x["slot"]) == _run(slot))
    run_node = F.filter(array["runs"], lambda x: x["slot"] == _run(slot))[0]
    path = F.concat(F.when(array["here"] >= 1, _step(run, own)).otherwise(none),
                    F.when(array["here"] >= 2, _step(array["runs"], run_node)).otherwise(none), "above")
    return (members.withColumn("array_at", array_of).join(above, ["group", "array_at"])
            .withColumn("path", path).drop("array_at", "array", "above"))


def _steps(sizes: DataFrame) -> int:
    return -(-(sizes.agg(F.max(_levels(F.col("n_leaves")))).first()[0] or 0) // 2)


def prove(leaves: DataFrame, id_column: str, group_column: str, leaf_column: str = "leaf") -> DataFrame:
    """``leaves`` with subroot, root and ``path``, the siblings of each leaf on its way to the root.

    ``path`` is an array with an entry (left, right) for each level: :func:`fold` gives the
    root from it, and changes with any byte of the row. All columns are kept; those that are
    called subroot, root or path are replaced.

    Groups are ordered by UTF-8 bytes, a null group first; leaves by id. Rows without an id, or
    with one that repeats in its group, come after the others in the order of their leaves, and
    rows that repeat exactly share one leaf. Each proof holds the siblings of its subroot, so
    groups should be few. An empty table gives an empty one.
    """
    rest = free_name(leaves, "rest")
    keep = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    rows = stored(leaves.select(field(F.col(f"`{group_column}`")).alias("group"), F.col(f"`{group_column}`").cast("string").alias("name"),
                                F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{leaf_column}`").alias("leaf"),
                                F.struct(*[F.col(f"`{c}`") for c in keep]).alias(rest)))
    placed, sizes = _placed(rows)
    sizes = stored(sizes)
    members = placed.join(broadcast_if_small(sizes), "group").select(
        "group", "name", "at", F.col("leaf").alias("node"), _levels(F.col("n_leaves")).alias("levels"), rest)
    proven = _proven(members, _steps(sizes))
    tops = stored(proven.groupBy("group").agg(F.min("name").alias("name"), F.min("top").alias("node")))
    n_groups = tops.count()
    order = Window.partitionBy("n_leaves").orderBy(F.asc_nulls_first("name"))
    subroots = (tops.withColumn("n_leaves", F.lit(n_groups)).withColumn("at", (F.row_number().over(order) - 1).cast("long"))
                .select(F.lit("").alias("group"), "at", "node", _levels(F.col("n_leaves")).alias("levels"),
                        F.col("group").alias("of")))
    roots = _proven(subroots, -(-(n_groups - 1).bit_length() // ARRAY_BITS) if n_groups > 1 else 0)
    roots = stored(roots.select(F.col("of").alias("group"), F.col("top").alias("root"), F.col("path").alias("last")))
    return proven.join(broadcast_if_small(roots), "group").select(
        f"{rest}.*", F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"))
