"""Each stage of the corpus pipeline on odd rows, and all of them in a row."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the stages use for results of their own.
CLASHING = ["toxicity", "removed_lines", "n_lines", "class_id", "contaminated", "n_words", "token_ids", "decoded", "_id", "_part"]
PASSAGE = "\n".join(f"line {i} of a passage that stands in two documents" for i in range(6))
DISTINCT = " ".join(f"word{i}" for i in range(80))
# Documents made up for these tests.
ODD = [
    (1, "A first page.\n" + PASSAGE),
    (2, "Another page, with an ending of its own.\n" + PASSAGE + "\nThe end."),
    (3, DISTINCT + " same"),
    (4, DISTINCT + " other"),
    (5, None),
    (6, ""),
    (7, "\n \n"),
    (8, "long " * 50_000),
    (9, "twice"),
    (9, "twice"),
    (None, "no id"),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", "a", len(t or "")) for i, t in ODD]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"'kept' AS {c}" for c in CLASHING if c not in ("token_ids", "decoded")))
    return docs.persist()


def run(stage, spark, docs, folder):
    found = STAGES[stage](spark, docs, folder)
    if stage != "tokens":
        assert found.columns == docs.columns
    return found


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, folder, stage):
    assert run(stage, spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def texts(found):
    return sorted(((r["doc_id"] or 0, r["text"] or "") for r in found.collect()))


def test_clean_documents_stay(spark, folder, odd):
    everything = sorted((i or 0, t or "") for i, t in ODD)
    assert texts(run("toxicity", spark, odd, folder)) == everything
    assert texts(run("decontamination", spark, odd, folder)) == everything


def test_repeated_passages_go(spark, folder, odd):
    found = run("line dedup", spark, odd, folder).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[1]["text"] == ODD[0][1]
    assert by_id[2]["text"] == "Another page, with an ending of its own.\nThe end."
    assert by_id[2]["n_chars"] == len(by_id[2]["text"]) and {5, 6, 7, 8, 9, None} <= set(by_id)


def test_near_duplicates_go(spark, folder, odd):
    found = [r["doc_id"] for r in run("near duplicates", spark, odd, folder).collect()]
    assert 3 in found and 4 not in found and {1, 2, 5, 6, 7, 8, 9, None} <= set(found)


def test_benchmark_texts_go(spark, folder):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").selectExpr("item_id + 1000 doc_id", "text")
    docs = items.selectExpr("doc_id", "text", "'en' lang", "'a' source", "1L n_chars")
    assert docs.count() > 0 == run("decontamination", spark, docs, folder).count()


def test_tokens_of_odd_rows(spark, folder, odd):
    found = run("tokens", spark, odd, folder)
    assert found.count() == len(ODD) and {"token_ids", "decoded"} < set(found.columns)
    assert found.where("text = 'twice'").first()["decoded"] == "twice</w>"


def test_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < found.count() < docs.count()
    assert found.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
