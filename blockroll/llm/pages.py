"""Main text of web pages, with boilerplate found by comparing the pages of a host.

What stands on a page outside its article (menus, notices, adverts, footers) is mostly
repeated on the host's other pages. Each page's words outside the article form a stream, and two
kinds of runs in the streams of a host are compared: whole blocks, as many as it takes to have
BLOCK_WORDS words, and stretches of STRETCH_WORDS words, which may begin and end inside a block;
longer repeats are chains of such runs. Runs that stand on two or more distinct pages are
boilerplate; what they leave is kept unless the markup itself says that it is no content. So a
phrase inside a block stays, however many pages use it, and so does the text of a page that is
there twice. Words inside an article are never taken for boilerplate, also where pages quote
each other.

Runs are grouped with partial aggregation, so the many pages of a large host don't meet
in one task.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.llm.common import text_slices, with_row_id
from blockroll.sources.sinks import stored

BLOCK_WORDS = 5
STRETCH_WORDS = 30
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
LABELS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that hold no text for readers: their content isn't even markup, or never shown.
UNREAD = frozenset("script style title textarea noscript template svg iframe object head".split())
# Elements, and words of class, id or role, that mark what isn't the page's content.
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
ASIDE_LABELS = frozenset("""ad ads advert adverts advertisement banner sponsored promo menu nav navigation navbar
    breadcrumb breadcrumbs header masthead footer sidebar widget cookie cookies consent notice popup modal newsletter
    subscribe share social comment comments respond login search""".split())
ARTICLE = frozenset(("article", "main"))
# Elements inside a line; any other ends the block of text before it.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup td th time tt u var wbr""".split())
SPACED = frozenset(("br", "td", "th"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_BLOCK = frozenset(("p", "li", "dt", "dd"))


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE:
        return not (in_article and name == "header")
    if name in ARTICLE or name in ("body", "html") or "=" not in attributes:
        return False
    # An article's header holds its title, and its parts may be about anything: there a label
    # counts only as a whole, so "share" marks an aside, but "share-price" doesn't.
    words = re.compile(r"\s+" if in_article else r"[^a-z]+")
    return any(word in ASIDE_LABELS and not (in_article and word == "header") for m in LABELS.finditer(attributes)
               for word in words.split((m[1] or m[2] or m[3] or "").lower()))


def blocks(page: str) -> list[tuple[list[str], bool, bool]]:
    """The blocks of text of a page, in order: words, inside an article, marked as aside."""
    out: list[tuple[list[str], bool, bool]] = []
    text: list[str] = []
    articles = depth = 0
    aside = unread = ""   # the open element that is passed over, and depth, how often it is open

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            out.append((words, articles > 0, bool(aside)))
        text.clear()

    at = 0
    for tag in TAG.finditer(page):
        if not unread:
            text.append(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if unread:
            if closing and name == unread:
                unread = ""
            continue
        if name in INLINE and not aside and not (tag[3] and _is_aside(name, tag[3], articles > 0)):
            if name in SPACED:
                text.append(" ")
            continue
        if name not in INLINE or name == aside or not aside:
            flush()
        if name in UNREAD:
            unread = "" if closing or tag[3].endswith("/") else name
            continue
        if aside in CLOSED_BY_BLOCK and name not in INLINE and not (closing and name == aside):
            aside, depth = "", 0
        if name in ARTICLE and not aside:
            articles = max(0, articles - 1) if closing else articles + 1
        if name in VOID:
            continue
        if aside:
            if name == aside:
                depth += -1 if closing else 1
                if not depth:
                    aside = ""
        elif not closing and _is_aside(name, tag[3], articles > 0):
            aside, depth = name, 1
    if not unread:
        text.append(page[at:].partition("<")[0])  # a tag that was cut off isn't text
    flush()
    return out


def _runs(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """First word and number of words of each run to compare, in a stream of blocks of these sizes."""
    total = sum(sizes)
    first = end = last = 0
    for size in sizes:
        while last < len(sizes) and end - first < BLOCK_WORDS:
            end, last = end + sizes[last], last + 1
        if end - first >= BLOCK_WORDS or not first:  # a stream of fewer words is one run
            yield first, end - first
        first += size
    for at in range(total - STRETCH_WORDS + 1):
        yield at, STRETCH_WORDS


def _stream_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run outside the articles: its row, its place in the page's stream, a digest of
    the host and the run, and one of all that the page says."""
    for part, pages in text_slices(batches, "html"):
        of, ats, sizes, digests, contents = [], [], [], [], []
        for i, (host, page) in enumerate(zip(part.column("host").to_pylist(), pages)):
            found = blocks(page)
            content = xxhash.xxh3_64_intdigest("\n".join(w for words, _, _ in found for w in words).encode()) - 2**63
            outside = [words for words, inside, _ in found if not inside]
            stream = [w.encode() for words in outside for w in words]
            ends = [0, *itertools.accumulate(len(w) + 1 for w in stream)]
            text = memoryview(b"\n".join(stream) + b"\n")
            seed = xxhash.xxh3_64_intdigest(host.encode())
            for at, size in _runs([len(words) for words in outside]):
                of.append(i)
                ats.append(at)
                sizes.append(size)
                digests.append(xxhash.xxh3_64_intdigest(text[ends[at]:ends[at + size]], seed) - 2**63)
                contents.append(content)
        of = pa.array(of, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [part.column("row").take(of), part.column("address").take(of), pa.array(ats, pa.int32()), pa.array(sizes, pa.int32()),
             pa.array(digests, pa.int64()), pa.array(contents, pa.int64())],
            names=["row", "address", "at", "size", "run", "content"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page without its boilerplate; ``repeated`` has the places and
    sizes of repeated runs."""
    for part, pages in text_slices(batches, "html"):
        out = []
        for page, repeated in zip(pages, part.column("repeated").to_pylist()):
            covered = {i for run in repeated or () for i in range(run["at"], run["at"] + run["size"])}
            kept, at = [], 0
            for words, inside, aside in blocks(page):
                if not inside:
                    words, at = [w for i, w in enumerate(words, at) if i not in covered], at + len(words)
                if words and not aside:
                    kept.append(" ".join(words))
            out.append("\n\n".join(kept))
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(out, pa.string())],
                                         names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Blocks are joined by an empty line. A null page is empty, and so is its text; pages without
    a url count as one host. Rows with the same url (without one: the same page_id), or that say
    the same, are one page, and nothing counts as repeated between them.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    numbered = with_row_id(pages.select(F.col("page_id").cast("long"), "url", "html"), "row")
    address = F.xxhash64("url", F.when(F.col("url").isNull(), F.coalesce("page_id", "row")))
    runs = (numbered.select("row", host.alias("host"), address.alias("address"), "html")
            .mapInArrow(_stream_runs, "row long, address long, at int, size int, run long, content long"))
    # Stored, so that the join has a shuffle of its own, in which Spark can split a very common run.
    shared = stored(runs.groupBy("run").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("address", "content")
                                              for f in (F.min, F.max)])
                    .where("min_address < max_address and min_content < max_content").select("run"))
    repeated = (runs.join(shared, "run").groupBy("row")
                .agg(F.collect_list(F.struct("at", "size")).alias("repeated")))
    return (numbered.join(repeated, "row", "left").select("page_id", "url", "html", "repeated")
            .mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
