"""Spelling variants against a comparison of all words."""

import re
from collections import Counter

from clusterloom.llm import spelling
from clusterloom.llm.spelling import edited_words, group_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def found(documents):
    rows = group_variants(documents).collect()
    result = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}
    assert len(result) == len(rows)
    return result


# Texts made up for these tests.
VARIANTS = [
    "accommodate " * 130, "accomodate " * 26, "Acomodate " * 5, "accommodata " * 9, "naïveté " * 30, "naivete naïvete " * 6, "naÏveté " * 5,
    "letter " * 25 + "lettre " * 5, "better " * 25 + "bettes " * 5, "setter " * 25, None, "", "short words only", "aaaaaaa " * 5 + "aaaaaa " * 30,
    ("b" * 3000 + " ") * 5 + ("b" * 2999 + " ") * 30,
]


def test_made_up_variants(spark):
    documents = spark.createDataFrame([(t, 1, "x") for t in VARIANTS], "text string, n int, word string")
    result = found(documents)
    assert result == expected(VARIANTS)
    assert result["acomodate"][4] == "accommodate" and result["bettes"][2] == "better"


def test_all_words_of_a_corpus(spark, corpus):
    docs, texts = corpus
    result = found(docs)
    assert result == expected(texts.values()) and sum(r[1] > 0 for r in result.values()) > 20


def test_small_filters_change_nothing(spark, corpus, monkeypatch):
    docs, _ = corpus
    usual = found(docs)
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 50)
    assert len(spelling.plan_filters({6: 150, 7: 160})) == 4
    assert found(docs) == usual


def test_empty_table(empty):
    assert group_variants(empty).columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert group_variants(empty).count() == 0


def test_every_edit_is_met_once():
    class All:
        sizes = {6: 1, 5: 1}

        def holds(self, hashes, length):
            return hashes == hashes

    made = [w for _, found in edited_words(["abbcde"], All()) for w in found]
    assert len(made) == len(set(made)) and all(one_apart("abbcde", w) for w in made)
    assert {"bbcde", "abcde", "abbcdf", "abbcd"} <= set(made) and "abbcda" not in made
