"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

The folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, ...) and ``labels`` (doc_id, toxic).
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.llm import bpe, decontaminate, license_scan, line_dedup, near_duplicates, quality_rules, secret_scan, sharding, toxicity, url_filter
from clusterloom.session import read_table

#: Verdict, host and path of each rule for crawled pages.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each crawled page by its url."""
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is test-set text, and of which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; shards hold equally many documents."""
    return sharding.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _span_list(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document, by kind and place."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_span_list(known), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of each document."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def _held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never used for fitting."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """A model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.fit_on(toxicity.labelled_texts(documents, labels.withColumn("label", F.col("toxic"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(documents, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def ids_sha256(token_ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hashlib.sha256(np.asarray(x).astype("<u4").tobytes()).hexdigest())

    return digest(token_ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text that they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(documents, tokenizer_path()).drop("text")
    return bpe.decode_ids(encoded, tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        ids_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines of passages that occurred earlier."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "removed_lines", "text"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document and its number of direct near duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of each document, exact and slightly misspelt."""
    found = license_scan.find_notices(read_table(spark, folder, "documents"))
    exact, near = F.col("exact"), F.col("near")
    known = F.transform(exact, lambda x: x["label"])
    labels = F.concat(known, F.transform(near, lambda x: x["label"]))
    edits = F.array_min(F.transform(near, lambda x: x["edits"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(F.transform(exact, lambda x: x["word"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(exact, lambda x: x["word"])).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(known)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.size(exact) > 0, 1.0).otherwise(F.coalesce(1 / (1 + edits), F.lit(0.0))).alias("score"),
    )
