"""Benchmark decontamination by canonical templates.

Words are reduced to a template: numbers, the units after them and names inside a
sentence become typed placeholders, so a question that was reused with other numbers or
names still has the benchmark's template. Windows of template words are joined by hash, and
those with names also as they read in lower case, as names can't be told in a text that is all in
small or capital letters. A passage about as long as an item counts as a copy if it has most of the item's windows, and
if each value that a placeholder has in the item always became the same value; windows that
are the same word for word count in any case. A window that the passage repeats counts once.

Documents are scanned once. A bitmap of fixed size, filled from the benchmark's windows,
passes over nearly all windows that can't match; only the others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.llm.common import free_name, text_slices, with_row_id
from blockroll.sources.sinks import stored

WINDOW_WORDS = 5
MIN_SHARE = 0.8
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hours minutes seconds days weeks months "
         "years percent usd eur dollars euros cents meters metres kilometers kilometres miles feet inches grams "
         "kilograms pounds liters litres degrees").split()
NUMBER, UNIT, NAME = 1, 2, 3
BITMAP_BITS = 2**26
BYTES_AT_ONCE = 1_000_000

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
UNBASE = pow(BASE, -1, 2**64)
WINDOW_SCHEMA = "row long, at int, window long, slots array<struct<place: int, value: long>>"


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each byte: is it part of a word (as bytes over 127 are), is it a digit, does it end a sentence."""
    digit = np.zeros(256, dtype=bool)
    digit[ord("0"):ord("9") + 1] = True
    word = digit.copy()
    word[ord("a"):ord("z") + 1] = word[ord("A"):ord("Z") + 1] = word[128:] = True
    stop = np.zeros(256, dtype=bool)
    stop[list(b".!?:\n\"")] = True
    return word, digit, stop


def _words(raw: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each word, hash of the word in lower case, and its template code, with
    names as placeholders and as words."""
    word, digit, stop = _classes()
    edge = np.flatnonzero(np.diff(word[low], prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    # Hash of bytes a to b: a difference of prefix sums, moved back to the power 0.
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum((low + np.uint64(1)) * _powers(BASE, len(low))[:len(low)], out=sums[1:])
    hashes = _mix((sums[end] - sums[start]) * _powers(UNBASE, len(low) + 1)[start])
    digits = np.concatenate(([0], np.cumsum(digit[low], dtype=np.int32)))
    number = digits[end] - digits[start] == end - start
    code = np.where(number, np.uint64(NUMBER), hashes)
    after = np.flatnonzero(number[:-1]) + 1
    code[after[np.isin(hashes[after], _unit_hashes()) & ~number[after]]] = UNIT
    # A name has one upper-case letter, its first, though no sentence ends before it.
    upper = np.concatenate(([0], np.cumsum(raw != low, dtype=np.int32)))
    wide = raw[start] > 127
    capital = ((upper[end] - upper[start] == 1) & (upper[np.minimum(start + 1 + wide, len(low))] > upper[start])
               & (end - start > 1 + wide))
    stops = np.concatenate(([0], np.cumsum(stop[raw], dtype=np.int32)))
    opens = stops[start] > stops[np.concatenate(([0], end[:-1]))]
    opens[:1] = True
    return start, hashes, np.where(capital & ~opens & ~number, np.uint64(NAME), code), code


def _unit_hashes() -> np.ndarray:
    out = []
    for unit in UNITS:
        low = np.frombuffer(unit.encode(), np.uint8)
        total = np.sum((low.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(low)), dtype=np.uint64)
        out.append(total)
    return _mix(np.array(out, dtype=np.uint64))


def _bit_of(windows: np.ndarray) -> np.ndarray:
    return (windows >> np.uint64(64 - BITMAP_BITS.bit_length() + 1)).astype(np.int64)


def template_windows(bitmap: Callable[[], np.ndarray] | None) -> Callable:
    """A function for mapInArrow over (row, text): the windows of each text that the
    bitmap doesn't rule out, or all of them. ``at`` counts words from the text's start.
    A window with names is there twice, with placeholders and with words for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap() if bitmap else None
        mixers = _powers(0xD6E8FEB86659FD93, WINDOW_WORDS + 1)[1:]
        for part, texts in text_slices(batches, "text", BYTES_AT_ONCE):
            data, low = [], []
            for text in texts:
                data.append(text.encode())
                low.append(text.lower().encode())
                if len(low[-1]) != len(data[-1]):  # few letters change length: then only A-Z change
                    low[-1] = data[-1].lower()
            first = np.cumsum([0] + [len(x) + 1 for x in data])
            raw = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
            start, hashes, *codes = _words(raw, np.frombuffer(b"\n".join(low) + b"\n", np.uint8))
            text_of = np.searchsorted(first, start, side="right") - 1
            first_word = np.searchsorted(text_of, np.arange(len(texts)))
            n = max(0, len(start) - WINDOW_WORDS + 1)
            whole = text_of[:n] == text_of[WINDOW_WORDS - 1:][:n]
            places, windows, slots = [], [], []
            for code in codes:
                window = np.zeros(n, np.uint64)
                for k in range(WINDOW_WORDS):
                    window += code[k:k + n] * mixers[k]
                window = _mix(window)
                where = whole.copy()
                if code is codes[0]:
                    with_names = window
                else:
                    where &= window != with_names
                if bits is not None:
                    bit = _bit_of(window)
                    where &= (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                where = np.flatnonzero(where)
                places.append(where)
                windows.append(window[where])
                slots += [[{"place": k, "value": int(hashes[i + k].view(np.int64))}
                           for k in range(WINDOW_WORDS) if code[i + k] <= NAME] for i in where.tolist()]
            where = np.concatenate(places)
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(text_of[where])),
                 pa.array((where - first_word[text_of[where]]).astype(np.int32)), pa.array(np.concatenate(windows).view(np.int64)),
                 pa.array(slots, pa.list_(pa.struct([("place", pa.int32()), ("value", pa.int64())])))],
                names=["row", "at", "window", "slots"])
    return run


def _bitmap(windows: DataFrame) -> bytes:
    """BITMAP_BITS bits, set for each window. Spark builds it in pieces of 4 KB, so what
    comes to the driver has the same bound for any benchmark."""
    shift = 64 - BITMAP_BITS.bit_length() + 1
    bit = F.shiftrightunsigned("window", shift)
    pieces = (windows.groupBy(F.floor(bit / 32768).alias("piece"))
              .agg(F.bitmap_construct_agg((bit % 32768).cast("long")).alias("bits")).collect())
    out = bytearray(BITMAP_BITS // 8)
    for p in pieces:
        out[p["piece"] * 4096:p["piece"] * 4096 + len(p["bits"])] = p["bits"]
    return bytes(out)


def contaminated(texts: DataFrame, items: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of ``row`` and ``item`` where text ``row`` holds a copy of text ``item``.

    Both inputs have a number (row) and a text. Returns row, item and ``share``, the part
    of the item's windows that the best copy has. Items of fewer than five words are never
    found, and null texts are empty.
    """
    spark = texts.sparkSession
    known = stored(items.select("row", "text").mapInArrow(template_windows(None), WINDOW_SCHEMA))
    sizes = known.groupBy("row").agg(F.count_distinct("at").alias("n_windows"))
    shared = spark.sparkContext.broadcast(_bitmap(known))
    hits = texts.select("row", "text").mapInArrow(
        template_windows(lambda: np.frombuffer(shared.value, np.uint8)), WINDOW_SCHEMA)
    asked = known.select(F.col("row").alias("item"), F.col("at").alias("item_at"), "window",
                         F.col("slots").alias("item_slots"))
    # A copy keeps its windows in step: their places differ from the item's by one number.
    met = (hits.join(asked, "window").withColumn("shift", F.col("at") - F.col("item_at"))
           .withColumn("values", F.zip_with("item_slots", "slots",
                                            lambda a, b: F.struct(a["value"].alias("asked"), b["value"].alias("got")))))
    # An item's length bounds these sets.
    same = F.forall("values", lambda v: v["asked"] == v["got"])
    copies = (met.groupBy("row", "item", "shift")
              .agg(F.collect_set("item_at").alias("places"), F.collect_set(F.when(same, F.col("item_at"))).alias("same"),
                   F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))
              .withColumn("consistent", F.size("values") == F.size(F.array_distinct(F.col("values.asked"))))
              .withColumn("places", F.when(F.col("consistent"), F.col("places")).otherwise(F.col("same"))))
    # A word put in or left out shifts the rest, so the parts of one copy add up where they stand
    # together. Stretches of 1.5 times the item's windows begin at every quarter of them, so one
    # of them holds any copy that is up to a quarter longer than the item.
    step = F.greatest(F.lit(1), F.floor(F.col("n_windows") / 4))
    last = F.floor((F.col("shift") + F.col("item_at")) / step)
    reach = F.ceil(F.col("n_windows") * 1.5 / step).cast("long")
    return (copies.select("row", "item", "shift", F.explode("places").alias("item_at"))
            .join(sizes.select(F.col("row").alias("item"), "n_windows"), "item")
            .select("row", "item", "n_windows", "item_at", F.explode(F.sequence(last - reach + 1, last)).alias("stretch"))
            .groupBy("row", "item", "n_windows", "stretch").agg(F.size(F.collect_set("item_at")).alias("n"))
            .groupBy("row", "item").agg(F.max(F.col("n") / F.col("n_windows")).alias("share"))
            .where(F.col("share") >= min_share))


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                     item_column: str = "item_id") -> DataFrame:
    """(doc_id, item_id, share) for every document that holds a benchmark item.

    Each row is a document or item of its own, also where ids are null or repeat, and appears
    under the id that it has. Null and empty texts and empty tables give nothing; other
    columns are not read.
    """
    numbered = lambda df, c: stored(with_row_id(df.select(F.col(c).alias("id"), F.col(text).alias("text")), "row"))
    texts, items = numbered(docs, id_column), numbered(benchmark, item_column)
    named = lambda df, row, c: df.select(F.col("row").alias(row), F.col("id").alias(c))
    return (contaminated(texts, items).join(named(texts, "row", id_column), "row").join(named(items, "item", item_column), "item")
            .select(id_column, item_column, "share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without a copy of a benchmark item, columns unchanged."""
    row = free_name(docs, "row")
    numbered = stored(with_row_id(docs, row))
    found = contaminated(numbered.select(F.col(row).alias("row"), F.col(text).alias("text")),
                         with_row_id(benchmark.select("text"), "row"))
    return (numbered.join(found.select(F.col("row").alias(row)).distinct(), row, "left_anti")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
