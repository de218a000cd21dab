"""Document quality rules with a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit for each failed rule; a policy is a named set of rules, so applying another version
of a policy, or finding out what a rule contributes, reads only the stored bits.

Everything runs as Spark expressions inside the row: no shuffle, whatever a source's
share of the documents. Repeats are found by sorting hashes, so the work stays close to
linear in the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockroll.llm.common import free_name

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")

# Rules by bit: name -> condition on the measurements under which a document fails.
# 0 and 1 are the base rules; the others tell prose from markup, shouting and tables.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "shouting": "2 * n_upper > word_chars",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}

# Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def _count_repeat_words(words: Column) -> dict[str, Column]:
    """Steps, as columns to add in order, up to ``_repeat``: the words covered by windows
    of WINDOW_WORDS words that occur twice or more in the text, the first included.

    A window's hash doubles up: pairs of words, pairs of pairs, pairs of those.
    """
    def paired(name: str, step: int) -> Column:
        shifted = F.slice(name, step + 1, F.greatest(F.size(name), F.lit(1)))
        return F.zip_with(name, shifted, lambda a, b: F.xxhash64(a, b))

    place = F.transform("_w8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rest = F.greatest(F.size("_order"), F.lit(1))
    pairs = F.zip_with("_order", F.slice("_order", 2, rest),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    gaps = F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                      lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    return {
        "_w1": F.transform(words, lambda w: F.xxhash64(w)),
        "_w2": paired("_w1", 1),
        "_w4": paired("_w2", 2),
        "_w8": F.slice(paired("_w4", 4), 1, F.greatest(F.size("_w1") - F.lit(WINDOW_WORDS - 1), F.lit(0))),
        # Most texts repeat nothing: only the others are sorted.
        "_order": F.when(F.size(F.array_distinct("_w8")) < F.size("_w8"), F.array_sort(place))
                   .otherwise(F.slice(place, 1, 0)),
        "_starts": starts,
        "_repeat": F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap),
    }


def measured(texts: DataFrame, text: str, key: str) -> DataFrame:
    """One row per row of ``texts``: ``key`` and the measurements of column ``text``."""
    df = texts.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    df = df.withColumn("_words", F.filter(F.split("_text", SPACE), lambda w: w != ""))
    df = df.withColumn("_joined", F.array_join("_words", ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    for name, step in _count_repeat_words(F.col("_words")).items():
        df = df.withColumn(name, step)
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length("_joined").cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_joined", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeat").cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("_joined", r"\P{Lu}+", "")).cast("long").alias("n_upper"))
    # inline() keeps a later filter on the measurements from being pushed below the steps
    # above, which would repeat them inside one another.
    return df.select(F.col("_key").alias(key), F.inline(F.array(measures)))


def ledger(texts: DataFrame, text: str, key: str, rules: dict[str, str] = RULES) -> DataFrame:
    """The measurements and ``failed_rules``, a long whose bit i is set if rule i fails.

    A null text counts as empty, so it fails ``few_words``. Rows keep their number: a
    repeated row has a repeated ledger line.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(rules.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(texts, text, key).withColumn("failed_rules", failed)


def policy_mask(policy: str, rules: dict[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, name in enumerate(rules) if name in POLICIES[policy])


def rejected(policy: str, failed: str = "failed_rules") -> Column:
    """True where a document fails any rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger_rows: DataFrame, policy: str, rules: dict[str, str] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that only it rejects.

    The ledger is first counted by distinct bitmask, of which there are few.
    """
    mask = policy_mask(policy, rules)
    masks = (ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits"))
             .agg(F.count("*").alias("n")))
    sums = []
    for i, name in enumerate(rules):
        if mask >> i & 1:
            hit = F.col("bits").bitwiseAND(F.lit(1 << i)) != 0
            alone = F.col("bits") == F.lit(1 << i)
            sums.append(F.struct(F.lit(name).alias("rule"),
                                 F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                                 F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("only_this")))
    return masks.agg(F.array(*sums).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def keep_good(docs: DataFrame, text: str = "text", policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with their own columns unchanged."""
    whole = free_name(docs, "row")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(whole), F.col(text).alias("_t"))
    return ledger(packed, "_t", whole).where(~rejected(policy)).select(f"{whole}.*")
