"""The token encoder against the tokenizers library, and the toxicity model on held-out texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clusterloom.llm import bpe, toxicity
from clusterloom.llm.queries import tokenizer_path
from clusterloom.llm.words import byte_blocks, hash_words


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_path(), encoding="utf-8") as f:
        return bpe.Codec(f.read())


def encode(codec, texts):
    ids, ends = codec.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)]


def test_encoder_agrees_on_odd_words(codec, library):
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    whole = [w[:-4] for w in codec.vocabulary if w.endswith("</w>") and w[:-4].isalpha()]
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += ["".join(rng.choices(whole, k=rng.randint(2, 4))) for _ in range(3000)]
    texts += [rng.choice(["a", "ab", "the", "0", "-", "é", "日本"]) * rng.randint(1, 30) for _ in range(300)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x1FFFF)])) for _ in range(20)) for _ in range(2000)]
    texts += ["<|startoftext|>abc <|endoftext|>", "", "  ", "a<|endoftext|>b's we'll", "İΣΣ ß \u0000", "</w> a</w>b", "<|x|>"]
    assert encode(codec, texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoder_starts_its_memory_anew(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 5)
    for text in ("one two three four five six", "seven one two", "two <|endoftext|>"):
        assert encode(codec, [text]) == [library.encode(text, add_special_tokens=False).ids]


def test_texts_encode_and_decode_as_in_the_library(corpus, library, empty):
    docs, texts = corpus
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_path()), tokenizer_path()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(empty, tokenizer_path()).count() == 0


def test_word_hashes_follow_the_words(corpus, words):
    texts = list(corpus[1].values())
    known = {}
    for first, after, data, bounds in byte_blocks(pa.array(texts), 50_000):
        hashes, of_text = hash_words(data, bounds)
        for i in range(first, after):
            own = hashes[of_text[i - first] : of_text[i - first + 1]].tolist()
            assert len(own) == len(words(texts[i]))
            for word, h in zip(words(texts[i]), own, strict=True):
                assert known.setdefault(word, h) == h
    assert len(set(known.values())) == len(known)


def test_machine_learns_a_pair_that_no_sum_of_weights_tells(spark):
    # Made-up texts: toxic exactly if one of "red" and "blue" comes without the other.
    rng = random.Random(2)
    rows = []
    for _ in range(3000):
        red, blue = rng.random() < 0.5, rng.random() < 0.5
        rows.append((" ".join(["red"] * red + ["blue"] * blue + ["plain"]), int(red != blue)))
    terms, ends = [], [0]
    for _, _, data, bounds in byte_blocks(pa.array([r[0] for r in rows])):
        t, e = toxicity.term_rows(data, bounds)
        terms.append(t)
        ends += (e[1:] + ends[-1]).tolist()
    labels = np.array([r[1] for r in rows], float)
    model = toxicity.fit(np.concatenate(terms), np.array(ends), labels)
    right = (model.scores(np.concatenate(terms), np.array(ends)) >= 0.5) == labels
    assert right.mean() > 0.95


def test_toxicity_of_texts_that_were_held_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").selectExpr("doc_id", "text", "toxic label")
    model = toxicity.fit_on(labelled.where("doc_id % 5 <> 0"))
    rows = toxicity.score_texts(labelled.where("doc_id % 5 = 0"), model).select("label", "toxicity").collect()
    toxic, clean = [r[1] for r in rows if r[0]], [r[1] for r in rows if not r[0]]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.93
    assert np.mean([c < 0.5 for c in clean]) > 0.98 and np.mean([t >= 0.5 for t in toxic]) > 0.6


def test_toxicity_of_odd_texts(spark, corpus, empty):
    docs, texts = corpus
    model = toxicity.fit_on(spark.createDataFrame([("bad", 1), ("good", 0), (None, 0), ("x", None)], "text string, label int"))
    rows = toxicity.score_texts(docs, model).collect()
    assert len(rows) == len(texts) and all(0 <= r["toxicity"] <= 1 for r in rows)
    none = toxicity.fit_on(spark.createDataFrame([], "text string, label int"))
    assert toxicity.score_texts(empty, none).count() == 0


def test_labels_are_chosen_before_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "no id"), (50, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 51, 2)] + [(1, None), (None, 1), (99, 1)], "doc_id long, label int")
    found = {tuple(r) for r in toxicity.labelled_texts(docs, labels).collect()}
    assert found == {(f"text {i}", 0) for i in range(0, 50, 2)} | {(None, 0)}
    assert toxicity.labelled_texts(docs, labels.where("doc_id < 50"), sample_rows=7).count() == 7
