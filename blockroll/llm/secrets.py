"""Search for secrets in texts.

Three patterns find credentials that are written in a known way. The others are told from
ordinary identifiers by two Markov models of characters, one of random strings and one of
identifiers: a string is reported where the first explains it better, by the log-likelihood
ratio per character. The models are trained from labelled samples: strings of known kinds and
what the corpus itself holds.

Everything runs as Spark expressions. Training brings the two tables of character pairs to the
driver, whose size the alphabet fixes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, group that holds the secret, and its least length. In the order in which
# spans of different kinds with one start are listed.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
MODEL_KIND = "model"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{6,}(?![A-Za-z0-9+/_=-])"
SYMBOLS = 128
RUN = 256
WORDS = r"([A-Za-z]{3,12})[^A-Za-z]+([A-Za-z]{3,12})[^A-Za-z]+([A-Za-z]{3,12})"
N_RANDOM = 20_000  # random strings made for training
MIN_RATIO = 0.75  # log-likelihood ratio per pair of characters


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """start, end, kind and found (the group) for each match, leftmost first and without
    overlap. Places count code points; matches with a shorter group are left out.

    What lies between the matches gives their places. They are added up in runs of RUN matches,
    so that a text with very many takes time in proportion to them.
    """
    step = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                      lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    if group:
        step = F.zip_with(step, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                          lambda s, g: F.struct(s["m"].alias("m"), s["gap"].alias("gap"), g.alias("g")))
    else:
        step = F.transform(step, lambda s: F.struct(s["m"].alias("m"), s["gap"].alias("gap"), s["m"].alias("g")))
    none = F.array().cast("array<struct<start: int, end: int, kind: string, found: string>>")

    def add(done: Column, s: Column) -> Column:
        start = done["at"] + F.length(s["gap"])
        end = start + F.length(s["m"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), s["g"].alias("found")))
        return F.struct(end.alias("at"), F.when(F.length(s["g"]) >= least, F.concat(done["all"], one))
                        .otherwise(done["all"]).alias("all"))

    def runs(steps: Column) -> Column:
        last = F.greatest(F.floor((F.size(steps) - 1) / RUN).cast("int"), F.lit(0))
        return F.aggregate(F.sequence(F.lit(0), last), F.array(F.struct(F.lit(0).alias("at"), none.alias("all"))),
                           lambda done, i: F.concat(done, F.array(F.aggregate(
                               F.slice(steps, i * RUN + 1, F.lit(RUN)),
                               F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("all")), add))))
    # The array around the steps gives them a name, so that they are found once.
    found = F.transform(F.array(F.filter(step, lambda s: s["m"].isNotNull())), runs)[0]
    found = F.flatten(F.transform(found, lambda run: run["all"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _pairs(text: Column) -> Column:
    """Neighbouring characters of an ASCII text, as first * SYMBOLS + second."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    codes = F.filter(codes, lambda c: c.between(1, SYMBOLS - 1))
    following = F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1)))
    return F.filter(F.zip_with(codes, following, lambda a, b: a * SYMBOLS + b), lambda p: p.isNotNull())


def train(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log of how much likelier the second follows the
    first in a random string than in an identifier.

    ``samples`` has rows (text, is_secret). Pairs are counted over all rows, with one added
    to each, so without samples every ratio is 0.
    """
    counts = (samples.where("text is not null and is_secret is not null")
              .select("is_secret", F.explode(_pairs(F.col("text"))).alias("pair"))
              .groupBy("is_secret", "pair").count().collect())
    tables = {True: [0.1] * SYMBOLS**2, False: [0.1] * SYMBOLS**2}
    for r in counts:
        tables[r["is_secret"]][r["pair"]] += r["count"]
    totals = {k: [sum(t[i:i + SYMBOLS]) for i in range(0, SYMBOLS**2, SYMBOLS)] for k, t in tables.items()}
    return [math.log(tables[True][p] / totals[True][p // SYMBOLS]) - math.log(tables[False][p] / totals[False][p // SYMBOLS])
            for p in range(SYMBOLS**2)]


def ratio(text: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a string, per pair of its characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    pairs = _pairs(text)
    total = F.aggregate(pairs, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")),
                        lambda t, p: F.struct((t["sum"] + F.element_at(table, p + 1)).alias("sum"), (t["n"] + 1).alias("n")),
                        lambda t: t["sum"] / F.greatest(t["n"], F.lit(1)))
    return total


def random_strings(spark: SparkSession, n: int = N_RANDOM, seed: str = "") -> DataFrame:
    """``n`` random strings of 16 to 43 characters (column text), in equal parts of base64, letters
    and digits, small letters and digits, and capitals and digits. The same for the same seed."""
    digest = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    mixed = F.base64(digest)
    plain = F.translate(mixed, "+/=", "")
    kinds = F.array(mixed, plain, F.lower(plain), F.upper(plain))
    return spark.range(n).select(F.substring(kinds[(F.col("id") % 4).cast("int")], F.lit(1), (16 + F.col("id") % 28).cast("int")).alias("text"))


def identifiers(texts: DataFrame) -> DataFrame:
    """One identifier (column text) for each text with three words in a row, made of them: in snake
    case, camel case, as a path, with a date, or as a chain of words."""
    a, b, c = (F.regexp_extract("text", WORDS, k) for k in (1, 2, 3))
    day = F.concat(F.lit("2"), F.lpad(F.pmod(F.hash("text"), F.lit(10**7)).cast("string"), 7, "0"))
    forms = F.array(F.lower(F.concat_ws("_", a, b, c)), F.concat(F.lower(a), F.initcap(b), F.initcap(c)), F.concat_ws("/", a, b, c),
                    F.concat_ws("-", a, b, day), F.concat_ws("-", a, b, c), F.upper(F.concat_ws("_", a, b, c)))
    return (texts.where(F.col("text").rlike(WORDS))
            .select(forms[F.pmod(F.xxhash64("text"), F.lit(6)).cast("int")].alias("text")))


def samples(texts: DataFrame) -> DataFrame:
    """Labelled samples for a corpus (column text). Random are generated strings and what
    follows a credential's name; identifiers are one word of each text, and one made of its words."""
    kind, pattern, group, least = PATTERNS[0]
    assigned = (texts.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).alias("text"))
                .where(F.length("text") >= least))
    ordinary = texts.select(F.regexp_extract("text", ORDINARY, 0).alias("text")).where("text <> ''")
    return (random_strings(texts.sparkSession).union(assigned).withColumn("is_secret", F.lit(True))
            .union(identifiers(texts).union(ordinary).withColumn("is_secret", F.lit(False))))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", out: str = "secrets",
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with column ``out``: start, end and kind of all spans, by start and kind.

    Spans of the patterns are always there. The models add spans of kind MODEL_KIND, except
    where they lie within a span of a pattern. Null texts have none.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != out]).alias("rest")
    found = docs.select(rest, source.alias("text"))
    base = [spans(F.col("text"), *p) for p in PATTERNS]
    found = found.select("rest", F.concat(*base).alias("base"), spans(F.col("text"), MODEL_KIND, CANDIDATE).alias("more"))
    more = F.filter("more", lambda s: ratio(s["found"], model) >= min_ratio)
    found = found.select("rest", "base", more.alias("more"))
    more = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    rank = F.create_map(*[x for i, k in enumerate([*(p[0] for p in PATTERNS), MODEL_KIND]) for x in (F.lit(k), F.lit(i))])
    ordered = F.array_sort(F.transform(F.concat("base", more), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("rest.*", F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias(out))
