import os
import re

import pytest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="session")
def words():
    return words_of


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """Documents with a few odd rows added, and the same as Python rows.  The added texts are made up for the tests."""
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    odd = [
        (900001, None),
        (900002, ""),
        (900003, " \n\t\n "),
        (900004, "one two"),
        (900005, "one two"),
        (900006, "word " * 30_000),
        (900007, "Ünï çode ΑΣ İ   日本語 " * 20),
    ]
    docs = table.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True).persist()
    return docs, {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, extra int")
