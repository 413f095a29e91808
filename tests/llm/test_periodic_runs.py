"""Periodic runs against a search of every period by comparing all words."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterloom.llm import periodic_runs
from clusterloom.llm.periodic_runs import collapse_runs, find_runs, split_words


def every_run(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def runs_of(words):
    number = {w: i + 1 for i, w in enumerate(dict.fromkeys(words))}
    return [tuple(r) for r in find_runs(np.array([number[w] for w in words], np.uint64), len(words)).tolist()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=30), st.integers(1, 5)), max_size=6))
def test_runs_in_texts_of_few_words(parts):
    words = [w for part, times in parts for w in part * times]
    assert runs_of(words) == every_run(words)


@pytest.mark.parametrize("period", [1, 2, 3, 5, 6, 7, 8, 15, 16, 31, 33, 100, 255, 256, 257])
def test_every_range_of_periods(period):
    rng = np.random.default_rng(period)
    text = [f"w{i}" for i in rng.permutation(5000)]
    for start in range(3):
        for length in (max(12, 2 * period) - 1, max(12, 2 * period), 3 * period + 12):
            words = text[: start + 40] + [text[1000 + i % period] for i in range(length)] + text[2000:2100]
            assert runs_of(words) == every_run(words)


def test_long_texts_of_one_word_or_two():
    n = 300_000
    assert runs_of(["a"] * n) == [(0, n, 1)]
    assert runs_of(["a"] * n + ["b"] + ["a"] * n) == [(0, n, 1), (n + 1, n, 1)]


# The added texts are made up for this test.
ODD = {-1: None, -2: "", -3: " \n ", -4: "go on " * 20, -5: "go on " * 20, -6: "Go go " * 5 + "go on " * 9, -7: "x " * 50_000, -8: "a b c " * 12}


def test_documents(spark, corpus):
    docs, texts = corpus
    extra = spark.createDataFrame(list(ODD.items()), "doc_id long, text string")
    texts = texts | ODD
    rows = collapse_runs(docs.select("doc_id", "text").unionByName(extra).selectExpr("*", "1 AS runs", "'x' AS collapsed")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split_words(texts[row["doc_id"]] or "")
        if len(words) > 3000:
            continue
        runs = [tuple(r) for r in row["runs"]]
        assert (row["n_words"], runs) == (len(words), every_run(words))
        assert row["collapsed"] == collapsed(words, runs)
    (long,) = [r for r in rows if r["doc_id"] == -7]
    assert ([tuple(r) for r in long["runs"]], long["collapsed"]) == ([(0, 50_000, 1)], "x")


def test_empty_table(empty):
    found = collapse_runs(empty)
    assert found.count() == 0 and found.columns == ["doc_id", "text", "extra", "n_words", "runs", "collapsed"]


def test_transforms_undo_each_other():
    rows = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, 64)).astype(np.uint64)
    assert (periodic_runs.transform_back(periodic_runs.transform(rows)) == rows).all()
