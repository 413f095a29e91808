"""The corpus pipeline: from crawled documents to clean, distinct, tokenized text.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All stages but the last return the columns of
``documents``.  Every stage's result is written as Parquet and read again, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.llm import bpe, decontaminate, line_dedup, near_duplicates, toxicity
from clusterloom.llm.queries import tokenizer_path, toxicity_model
from clusterloom.session import fresh_path, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    return toxicity.score_texts(docs, toxicity_model(spark, sf_dir)).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages of three lines or more that occurred earlier, and documents of which nothing is left."""
    edited = line_dedup.remove_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & (F.trim("text") == "")
    return edited.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which at least one word in twenty is test-set text."""
    found = decontaminate.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids and the text that they decode to."""
    return bpe.decode_ids(bpe.encode_texts(docs, tokenizer_path()), tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
