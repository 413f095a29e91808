"""Spelling variants in a corpus: rare words one letter away from a much more frequent one.

Comparing all words with all others is out of the question, so each word asks for
its neighbours: every word made by deleting or replacing one of its letters is
looked up.  There are over a thousand of these for a word, and nearly all are no
words.  A Bloom filter of the vocabulary, sent to every task, rules those out on
the spot; it is split by word length, and the bits of a word share one 64-bit
block.  Only what passes is shuffled, to a join with the vocabulary that drops
the filter's errors.

The filter has a fixed size at most.  A larger vocabulary is filtered in several
slices, one after another, so no task ever holds more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.words import lower_ascii, mix, random_odd
from clusterloom.session import materialize

WORD = "[A-Za-zÀ-ÿ]+"
#: The letters of a word after A-Z are lower-cased.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
SHORTEST = 6
LEAST_COUNT = 5
#: A word is taken for a variant of one that occurs this many times as often.
TIMES = 5
#: Words per 64-bit block of the filter, and bits per word.
WORDS_A_BLOCK = 2
BITS = 5
#: Blocks of the filter that a task holds at a time: 64 MB.
MOST_BLOCKS = 1 << 23
#: Edited words hashed at a time.
AT_ONCE = 1 << 20


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in ``text``, for every word of six letters or more that occurs five times."""
    words = documents.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letters_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def hash_letters(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A sum over the letters of each row, so that the hash of an edited word follows from the word's own; not yet mixed."""
    return (letters * weights[: letters.shape[1]]).sum(axis=1, dtype=np.uint64)


def place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block and the bits within it for each hash."""
    hashes = mix(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


class VocabularyFilter:
    """Bloom filters of the words of each length, one after another in ``blocks``; ``sizes`` tells their blocks by length.

    Of a vocabulary in several ``slices``, it holds the words whose hash falls into slice ``own``.
    """

    def __init__(self, sizes: dict[int, int], slices: int = 1, own: int = 0):
        self.sizes, self.slices, self.own = sizes, slices, own
        self.starts = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
        self.blocks = np.zeros(sum(sizes.values()), np.uint64)

    def covers(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash falls into this slice."""
        return mix(~hashes) % np.uint64(self.slices) == self.own

    def holds(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether words of ``length`` letters may be in this slice of the vocabulary; never false for one that is."""
        if length not in self.sizes:
            return np.zeros(len(hashes), bool)
        block, bits = place(hashes, self.sizes[length])
        found = self.blocks[self.starts[length] + block] & bits == bits
        if self.slices > 1:
            found[found] = self.covers(hashes[found])
        return found


def plan_filters(words_by_length: dict[int, int]) -> list[VocabularyFilter]:
    """Empty filters for the slices of a vocabulary, each of about MOST_BLOCKS at most."""
    slices = -(-sum(words_by_length.values()) // (WORDS_A_BLOCK * MOST_BLOCKS))
    sizes = {length: -(-words // (WORDS_A_BLOCK * slices)) for length, words in words_by_length.items()}
    return [VocabularyFilter(sizes, slices, own) for own in range(max(slices, 1))]


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def fill(known: VocabularyFilter, vocabulary: DataFrame) -> VocabularyFilter:
    """``known`` with the words of its slice, put together block by block in Spark."""

    def bits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, rows in _by_length(words):
                hashes = hash_letters(letters_of([words[i] for i in rows]), random_odd(length, 2))
                block, bits = place(hashes[known.covers(hashes)], known.sizes[length])
                yield pa.record_batch([pa.array(known.starts[length] + block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    blocks = vocabulary.select("word").mapInArrow(bits_of, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    known.blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return known


def edited_words(words: list[str], known: VocabularyFilter) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words made from ``words`` by one edit that ``known`` may hold, each with the row it was made from.

    An edit deletes a letter or puts one with a higher code point in its place.
    Every two words one edit apart are met once, from one of the two.
    """
    alphabet = np.array(LETTERS, np.uint64)
    for length, rows in _by_length(words):
        weights = random_odd(length, 2)
        step = max(AT_ONCE // (length * len(alphabet)), 1)
        for at in range(0, len(rows), step):
            own = rows[at : at + step]
            letters = letters_of([words[i] for i in own])
            whole = hash_letters(letters, weights)
            # Without letter i, the letters before it keep their weights and those after it move up by one.
            kept = np.cumsum(letters * weights, axis=1, dtype=np.uint64)
            moved = np.cumsum((letters[:, 1:] * weights[:-1])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
            shorter = np.pad(kept[:, :-1], ((0, 0), (1, 0))) + np.pad(moved, ((0, 0), (0, 1)))
            # Of equal letters in a row, deleting any gives the same word.
            first = np.pad(letters[:, 1:] != letters[:, :-1], ((0, 0), (1, 0)), constant_values=True)
            row, i = np.nonzero(first)
            good = known.holds(shorter[row, i], length - 1)
            found = [words[own[r]][:j] + words[own[r]][j + 1 :] for r, j in zip(row[good].tolist(), i[good].tolist())]
            yield own[row[good]], found
            if length not in known.sizes:
                continue
            # A single long word is taken a few letters at a time.
            width = max(AT_ONCE // (len(own) * len(alphabet)), 1)
            for left in range(0, length, width):
                part = letters[:, left : left + width, None]
                changed = whole[:, None, None] + (alphabet - part) * weights[left : left + width][:, None]
                row, i, letter = np.nonzero(alphabet > part)
                good = known.holds(changed[row, i, letter], length)
                row, i, letter = row[good], i[good] + left, alphabet[letter[good]]
                found = [words[own[r]][:j] + chr(c) + words[own[r]][j + 1 :] for r, j, c in zip(row.tolist(), i.tolist(), letter.tolist())]
                yield own[row], found


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one letter apart, in both directions: ``word``, ``near``, ``near_n``."""
    by_length = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}

    def candidates(empty: VocabularyFilter) -> DataFrame:
        known = vocabulary.sparkSession.sparkContext.broadcast(fill(empty, vocabulary))

        def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, found in edited_words(batch.column("word").to_pylist(), known.value):
                    yield pa.record_batch([*(batch.column(c).take(pa.array(rows)) for c in ("word", "n")), pa.array(found, pa.string())], names=["word", "n", "near"])

        return vocabulary.select("word", "n").mapInArrow(edit, "word string, n bigint, near string")

    found = reduce(DataFrame.unionByName, map(candidates, plan_filters(by_length)))
    pairs = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pair = lambda *columns: F.struct(*(F.col(c).alias(n) for c, n in zip(columns, ("word", "near", "near_n"))))
    return pairs.select(F.inline(F.array(pair("word", "near", "near_n"), pair("near", "word", "n"))))


def _roots(variants: DataFrame) -> DataFrame:
    """Follows ``form`` from each ``word`` to its end, twice as far with every join."""
    ends = variants.select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = materialize(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("_moved")))
        if not ends.where("_moved").head(1):
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def group_variants(documents: DataFrame) -> DataFrame:
    """Each word of the corpus with the form it is a variant of: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    Takes ``text``.  A word is a run of Latin letters with A-Z lower-cased; it
    counts if it has six letters and occurs five times.  Two words are near if
    one letter inserted, deleted or replaced turns one into the other.  ``form``
    is the most frequent near word, of equals the one first in code-point order,
    if it occurs at least five times as often; else null.  ``root`` follows the
    forms to the last, and is the word itself where there is none.

    Null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows.
    """
    vocabulary = materialize(count_words(documents.select("text")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = F.col("n_near").isNotNull() & (-F.col("best.less") >= TIMES * F.col("n"))
    found = materialize(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"),
            F.when(likely, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
