"""Quality rules for texts, run as a short-circuit cascade.

Basic counts are taken of every text.  Texts that pass the basic limits go on to
further rules, and a text is judged no further once a rule rejects it.  The
rules' order is set by measurement: on a sample, each rule's running time and
share of rejected texts are taken, and the rules that reject most for their cost
come first.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.words import let

SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_ROWS = 2_000
#: Times that each rule is run on the sample, and the least cost that such a run can tell from none.
TIMINGS = 4
LEAST_SECONDS = 1e-3


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated(words: Column) -> Column:
    """How many words lie in a run of five words that the text holds more than once."""

    def grams(hashes: Column) -> Column:
        found = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, WINDOW))))
        return F.slice(found, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    def covered(found: Column) -> Column:
        # Plain numbers sort much faster than structs, so each holds a hash's upper bits and its place.
        n = F.size(found)
        place = F.when(n < 1 << 15, (1 << 15) - 1).when(n < 1 << 20, (1 << 20) - 1).otherwise((1 << 28) - 1).cast("bigint")

        def places(order: Column, mask: Column) -> Column:
            full = lambda x: F.get(found, x.bitwiseAND(mask).cast("int"))
            same = lambda x, i: F.coalesce(full(F.get(order, i)) == full(x), F.lit(False))
            twice = F.filter(order, lambda x, i: same(x, i + 1) | F.when(i > 0, same(x, i - 1)).otherwise(False))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask).cast("int")))

        def sorted_places(mask: Column) -> Column:
            packed = F.transform(found, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("bigint")))
            return let(F.sort_array(packed), lambda order: places(order, mask))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return F.when(F.size(F.array_distinct(found)) == n, 0).otherwise(let(let(place, sorted_places), length))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), grams), covered)


def with_counts(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` with the basic counts of ``text`` and ``base_failed``.

    n_words: runs of characters other than white space; word_chars: their code
    points; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word
    that equal an earlier line; n_repeat_words: words in five-word runs that
    occur twice or more, the first time included.  Too few words (under 10) or
    too many repeated ones (over a fifth) fail.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    words = F.array_remove(F.split(text, SPACE), "")
    counted = documents.withColumns(
        {
            "_w": let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated(w).cast("bigint").alias("twice"))),
            "word_chars": _without(text, _SPACES).cast("bigint"),
            "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("bigint"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        }
    ).withColumns({"n_words": F.col("_w.n"), "n_repeat_words": F.col("_w.twice")})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.drop("_w").withColumn("base_failed", failed)


def further_rules() -> dict[str, Column]:
    """The rules after the basic ones: each is true for a text to reject."""
    text, words = F.col("text"), F.col("n_words")
    lines = F.length(text) - _without(text, "\n") + 1
    return {
        "word length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * lines,
        "few letters": 2 * F.length(F.regexp_replace(text, r"\P{L}+", "")) < F.col("word_chars"),
        "shouting": 2 * F.length(F.regexp_replace(text, r"\P{Lu}+", "")) > F.col("word_chars"),
        "cut-off lines": 10 * F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)$")) > 3 * lines,
    }


def _seconds(query: DataFrame) -> float:
    """The shortest of several running times, which other work on the machine disturbs least."""
    times = []
    for _ in range(TIMINGS):
        began = time.perf_counter()
        query.first()
        times.append(time.perf_counter() - began)
    return min(times)


def order_by_worth(rejected: Mapping[str, int], seconds: Mapping[str, float], fixed: float) -> list[str]:
    """The rules' names by rejected texts per second, most first.

    ``fixed`` is the time of a job that applies no rule; only what a rule takes
    beyond it is the rule's own cost.  Rules that reject nothing come last, the
    cheapest of them first.
    """
    cost = {name: max(taken - fixed, LEAST_SECONDS) for name, taken in seconds.items()}
    return sorted(cost, key=lambda name: (-rejected[name] / cost[name], cost[name]))


def cascade_order(documents: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejected texts per second, most first, as measured on about ``sample_rows`` texts."""
    total = documents.count()
    if not total:
        return list(rules)
    sample = with_counts(documents.select("text").sample(min(1.0, sample_rows / total), seed=7)).where(~F.col("base_failed")).persist()
    try:
        found = sample.agg(*(F.count_if(rule).alias(name) for name, rule in rules.items())).first()
        seconds = {name: _seconds(sample.agg(F.count_if(rule))) for name, rule in rules.items()}
        return order_by_worth(found.asDict(), seconds, _seconds(sample.agg(F.count_if("base_failed"))))
    finally:
        sample.unpersist()


def judge_quality(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, the counts of :func:`with_counts`, and ``kept``.

    ``kept`` is false for texts that fail the basic limits or any further rule.
    A null or empty text is rejected.  Rows are judged each for itself, so
    repeated rows agree.  Columns named like a result are replaced.
    """
    counted = with_counts(documents)
    rules = further_rules()
    verdict = F.when(F.col("base_failed"), False)
    for name in cascade_order(documents, rules):
        verdict = verdict.when(rules[name], False)
    return counted.withColumn("kept", verdict.otherwise(True))
