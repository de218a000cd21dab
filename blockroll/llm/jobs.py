"""The corpus operators as jobs: (spark, source_dir) -> DataFrame, over whole tables.

``source_dir`` holds documents, pages, benchmark and conversations as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockroll.llm import (collocations, decontaminate, encode, licenses, line_dedup, manifest, pages, passages,
                           quality, secrets, simhash, token_counts)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts of documents that repeat an earlier document, with their places."""
    return passages.repeated_passages(_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the text."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    return (encode.decode(encode.encode(docs)).select(
        "doc_id", F.floor(F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def line_deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that repeat a passage of an earlier document."""
    return line_dedup.dedup_lines(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.token_counts(_table(spark, source_dir, "documents"), limit=2048)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of likely secrets in every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = secrets.train(secrets.samples(docs.select("text")))
    found = secrets.find_secrets(docs, model).select("doc_id", "secrets")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.MODEL_KIND)
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    rows = quality.ledger(_table(spark, source_dir, "documents"), "text", "doc_id")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       quality.rejected("base").alias("base_failed"), (~quality.rejected("v1")).alias("kept"),
                       "failed_rules")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    return decontaminate.benchmark_copies(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(_table(spark, source_dir, "pages"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document, and how far they restrict its use."""
    rows = licenses.find_licenses(_table(spark, source_dir, "documents"))
    base = F.filter("found", lambda f: f["source"] == "notice")
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    first = F.transform(base, lambda f: f["first_word"])
    return rows.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                       F.array_min(first).cast("long").alias("first_word"), F.array_max(first).cast("long").alias("last_word"),
                       listed(base).alias("base_labels"), listed(F.col("found")).alias("labels"),
                       F.col("restriction").alias("score"))


def received_documents(docs: DataFrame, received: str) -> DataFrame:
    """The manifest of ``docs``, and whether each text as received (column ``received``) still
    agrees with it: leaf, subroot, root, a digest of the proof, and the root that follows from
    the received text."""
    values = lambda text: [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [F.col(text)]
    leaves = docs.select("doc_id", "lang", manifest.leaf(*values("text")).alias("leaf"),
                         manifest.leaf(*values(received)).alias("received_leaf"))
    proven = manifest.prove(leaves, "doc_id", "lang")
    return proven.select("doc_id", "leaf", "subroot", "root",
                         manifest.digest(manifest.siblings(F.col("path"))).alias("proof_sha256"),
                         manifest.fold(F.col("received_leaf"), F.col("path")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language."""
    return collocations.collocations(_table(spark, source_dir, "documents"))
