"""Removal of passages that occur more than once in the corpus.

Texts are cut into units: lines, and within a line its sentences, so that a passage pasted
into another paragraph is found too. Units are normalised (case, spaces), and their
digests grouped over the whole corpus. The occurrence that ranks first stays; all others
are to be removed.

A passage may begin and end inside a sentence. So where repeated units end, the unit next to them is
compared word by word with the one that stands there in the text that stays. What is repeated
without a gap is one passage, reported with its place in the original text if it has at least
MIN_PASSAGE_WORDS words, half of them in step with one text: what is shorter, or put together from
common short sentences, any two texts may share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockroll.llm.common import text_slices, with_row_id
from blockroll.sources.sinks import stored

MIN_PASSAGE_WORDS = 20
# A full stop after an initial or a title doesn't end a sentence.
SHORTENED = "|".join(rf"(?<=\b{x})" for x in ("[A-Za-z]", "Mr", "Ms", "Dr", "St", "Mrs", "Prof"))
UNIT = re.compile(rf"[^\n.!?]+(?:(?:[.!?]+(?!\s)|(?:{SHORTENED})\.(?=[^\S\n]))[^\n.!?]*)*[.!?]*")
LIST_NUMBER = re.compile(r"\s*\d+\.(?=[^\S\n])")
WORD = re.compile(r"\S+")
UNITS = "row long, rank long, id long, start int, end int, word int, n_words int, digest binary"


def _spans(text: str) -> Iterator[tuple[int, int]]:
    """Where each unit of a text begins and ends. The number of a list entry is no unit."""
    for m in UNIT.finditer(text):
        if not ((n := LIST_NUMBER.match(text, m.start())) and n.end() == m.end()):
            yield m.span()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each unit with its place, in characters and in words, and the digest of its words."""
    for part, texts in text_slices(batches, "text"):
        of, starts, ends, places, sizes, digests = [], [], [], [], [], []
        for i, text in enumerate(texts):
            place = 0
            for start, end in _spans(text):
                words = text[start:end].lower().split()
                if words:
                    of.append(i)
                    starts.append(start)
                    ends.append(end)
                    places.append(place)
                    sizes.append(len(words))
                    digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
                    place += len(words)
        of = pa.array(of, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [part.column("row").take(of), part.column("rank").take(of), part.column("id").take(of),
             *(pa.array(x, pa.int32()) for x in (starts, ends, places, sizes)), pa.array(digests, pa.binary())],
            names=["row", "rank", "id", "start", "end", "word", "n_words", "digest"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text from each asked place to the far end of the unit before or after it."""
    for part, texts in text_slices(batches, "text"):
        rows, places, sides, found = [], [], [], []
        for row, text, asked in zip(part.column("row").to_pylist(), texts, part.column("asked").to_pylist()):
            spans = [(start, end) for start, end in _spans(text) if not text[start:end].isspace()]
            starts = [start for start, _ in spans]
            for place, before in sorted({(a["place"], a["before"]) for a in asked}):
                at = bisect_left(starts, place) - before
                rows.append(row)
                places.append(place)
                sides.append(before)
                if not 0 <= at < len(spans):
                    found.append("")
                else:
                    found.append(text[spans[at][0]:place] if before else text[place:spans[at][1]])
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(places, pa.int32()), pa.array(sides, pa.bool_()),
                                          pa.array(found, pa.string())], names=["row", "place", "before", "next_to"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words next to a place are the same in both texts, and how many characters they take."""
    for batch in batches:
        n_words, n_chars = [], []
        for own, kept, before in zip(*(batch.column(c).to_pylist() for c in ("own", "kept", "before"))):
            step = -1 if before else 1
            n = 0
            for a, b in zip(own.lower().split()[::step], kept.lower().split()[::step]):
                if a != b:
                    break
                n += 1
            words = list(WORD.finditer(own)) if n else ()
            n_words.append(n)
            n_chars.append(0 if not n else len(own) - words[-n].start() if before else words[n - 1].end())
        yield pa.RecordBatch.from_arrays([batch.column("edge"), pa.array(n_words, pa.int32()), pa.array(n_chars, pa.int32())],
                                         names=["edge", "more_words", "more_chars"])


def _extensions(texts: DataFrame, later: DataFrame) -> DataFrame:
    """For the units of ``later`` beside which none is repeated: the words next to them that the
    kept text has too, as rows like those of ``later``."""
    order = Window.partitionBy("row").orderBy("word")
    after = F.col("word") + F.col("n_words")
    side = lambda before, place, kept: F.struct(F.lit(before).alias("before"), F.col(place).alias("place"),
                                                F.col(kept).alias("kept_place"))
    edges = (later.withColumn("sides", F.array(
        F.when(F.coalesce(F.lag(after).over(order), F.lit(-1)) != F.col("word"), side(True, "start", "kept_start")),
        F.when(F.coalesce(F.lead("word").over(order), F.lit(-1)) != after, side(False, "end", "kept_end"))))
        .select("row", "id", "kept_row", "kept_id", "shift", "word", "n_words", F.explode("sides").alias("s"))
        .where("s is not null").select("*", "s.*").drop("s"))
    edges = stored(edges)
    asked = (edges.select("row", "place", "before")
             .union(edges.select("kept_row", "kept_place", "before")).distinct()
             .groupBy("row").agg(F.collect_list(F.struct("place", "before")).alias("asked")))
    found = stored(texts.select("row", "text").join(asked, "row")
                   .mapInArrow(_neighbours, "row long, place int, before boolean, next_to string"))
    rest = [c for c in edges.columns if c != "before"]
    kept = found.select(F.col("row").alias("kept_row"), F.col("place").alias("kept_place"), "before", F.col("next_to").alias("kept"))
    both = (edges.join(found.withColumnRenamed("next_to", "own"), ["row", "place", "before"])
            .join(kept, ["kept_row", "kept_place", "before"])
            .select(F.struct(*rest, "before").alias("edge"), "own", "kept", "before"))
    longer = both.mapInArrow(_extended, f"edge {both.schema['edge'].dataType.simpleString()}, more_words int, more_chars int")
    before, place = F.col("edge.before"), F.col("edge.place")
    return longer.where("more_words > 0").select(
        "edge.row", "edge.id", "edge.kept_id", "edge.kept_row", "edge.shift",
        F.when(before, place - F.col("more_chars")).otherwise(place).alias("start"),
        F.when(before, place).otherwise(place + F.col("more_chars")).alias("end"),
        F.when(before, F.col("edge.word") - F.col("more_words")).otherwise(F.col("edge.word") + F.col("edge.n_words")).alias("word"),
        F.col("more_words").alias("n_words"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      rank: str | None = None, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """One row for each passage to remove: doc_id, start, end (code points, end exclusive),
    n_words, and kept_id, the document that keeps it, or most of it.

    Occurrences rank by column ``rank`` (a number; the id by default), then by row and
    place; nulls rank last. Null and empty texts have no passages, rows that repeat are
    documents of their own, and an empty table gives an empty one. Other columns are not read.
    With ``min_words=0`` every repeated unit is reported, however short.
    """
    # Stored, as rows must keep their numbers however often they are read.
    ranked = stored(with_row_id(docs.select(F.col(id_column).cast("long").alias("id"),
                                            F.coalesce(F.col(rank or id_column).cast("long"), F.lit(2**63 - 1)).alias("rank"),
                                            F.col(text).alias("text")), "row"))
    units = ranked.mapInArrow(_units, UNITS)
    place = F.struct("rank", "row", "start", "id", "end", "word")
    # Stored, so that the join has a shuffle of its own, in which Spark can split a very common line.
    kept = stored(units.groupBy("digest").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
                  .select("digest", "kept"))
    later = stored(units.join(kept, "digest")
                   .where((F.col("row") != F.col("kept.row")) | (F.col("start") != F.col("kept.start")))
                   .select("row", "id", "start", "end", "word", "n_words", F.col("kept.id").alias("kept_id"),
                           F.col("kept.row").alias("kept_row"), F.col("kept.start").alias("kept_start"),
                           F.col("kept.end").alias("kept_end"), (F.col("word") - F.col("kept.word")).alias("shift")))
    extensions = _extensions(ranked, later)
    order = Window.partitionBy("row").orderBy("word", "start")
    end = F.col("word") + F.col("n_words")
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.select(*extensions.columns).unionByName(extensions)
            .withColumn("opens", F.when(reach >= F.col("word"), 0).otherwise(1))
            .withColumn("passage", F.sum("opens").over(order))
            .groupBy("row", "passage", "kept_row", "shift")
            .agg(F.first("id").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("word").alias("word"),
                 F.max(end).alias("to_word"), F.sum("n_words").alias("in_step"), F.first("kept_id").alias("kept_id"))
            .groupBy("row", "passage")
            .agg(F.first("id").alias(id_column), F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("to_word") - F.min("word")).alias("n_words"), F.max("in_step").alias("in_step"),
                 F.max_by("kept_id", "in_step").alias("kept_id"))
            .where((F.col("n_words") >= min_words) & (2 * F.col("in_step") >= min_words)).drop("row", "passage", "in_step"))
