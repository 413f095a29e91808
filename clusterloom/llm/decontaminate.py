"""Benchmark decontamination: find documents that hold passages of a test set.

Both sides are winnowed: of every nine consecutive 5-word hashes the smallest is
kept, so any 13 words that a document and a test item share hold a hash that
both sides kept at the same place.  The kept hashes are joined, and each hit is
extended word by word to both sides; only a shared run of 13 words counts.  Test
items of fewer than 13 words are looked up whole.

The document's side is cut before the join by a bit table of fixed size that
holds the test set's hashes.  It only spares work: what passes it is compared
word by word, and a test set that fills the table loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.words import let, lower_ascii, split_words

WINDOW = 13
GRAM = 5
SIEVE_BITS = 1 << 18
BROADCAST_ROWS = 200_000
_PLACE = (1 << 28) - 1


def _word_hashes(words: Column) -> Column:
    # lower() also folds letters beyond ASCII; the word-by-word comparison after the join sorts those out.
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _gram_hashes(hashes: Column, size: int) -> Column:
    """For each place a hash of ``size`` words in its upper bits and the place in its lower 28."""
    grams = F.transform(
        hashes,
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, size)))
        .bitwiseAND(~_PLACE)
        .bitwiseOR(i.cast("bigint")),
    )
    return F.slice(grams, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))


def _kept(grams: Column, gram: Column, window: int) -> Column:
    """Whether ``gram`` is the smallest of some ``window`` consecutive hashes (or of all, if fewer)."""
    place = gram.bitwiseAND(_PLACE).cast("int")
    last = F.greatest(F.size(grams) - window, F.lit(0))
    starts = F.sequence(F.least(F.greatest(place - (window - 1), F.lit(0)), last), F.least(place, last))
    return F.exists(starts, lambda s: F.array_min(F.slice(grams, s + 1, F.lit(window))) == gram)


def _fingerprints(words: Column, grams: Column, size: int) -> Column:
    """Hash, place and surrounding words of each given hash; ``size`` 0 stands for the winnowed ones."""
    reach = WINDOW - GRAM if size == 0 else 0
    length = GRAM if size == 0 else size

    def one(gram: Column) -> Column:
        place = gram.bitwiseAND(_PLACE).cast("int")
        before = F.least(place, F.lit(reach))
        return F.struct(
            F.lit(size).alias("size"),
            gram.bitwiseAND(~_PLACE).alias("hash"),
            place.alias("place"),
            before.alias("before"),
            F.slice(words, place - before + 1, before + length + reach).alias("near"),
        )

    return F.transform(grams, one)


def _item_prints(benchmark: DataFrame) -> DataFrame:
    """One row for each hash kept of each test item."""

    def prints(words: Column) -> Column:
        def chosen(hashes: Column) -> Column:
            long = let(
                _gram_hashes(hashes, GRAM),
                lambda g: _fingerprints(words, F.filter(g, lambda x: _kept(g, x, WINDOW - GRAM + 1)), 0),
            )
            out = F.when(F.size(words) >= WINDOW, long)
            for size in range(1, WINDOW):
                out = out.when(F.size(words) == size, _fingerprints(words, _gram_hashes(hashes, size), size))
            return out

        return let(_word_hashes(words), chosen)

    found = benchmark.select("item_id", F.explode(let(split_words(F.col("text")), prints)).alias("p"))
    need = F.when(F.col("p.size") == 0, WINDOW).otherwise(F.col("p.size"))
    return found.select(
        "item_id",
        F.col("p.size").alias("size"),
        F.col("p.hash").alias("hash"),
        F.col("p.before").alias("item_before"),
        F.transform("p.near", lower_ascii).alias("item_near"),
        need.alias("need"),
    )


def _slot(hash_: Column) -> Column:
    return F.shiftrightunsigned(hash_, 64 - (SIEVE_BITS.bit_length() - 1))


def _sieve(prints: DataFrame) -> Column:
    """The bit table of the test set's hashes, as a constant array of 64-bit words."""
    words = [0] * (SIEVE_BITS // 64)
    for (slot,) in prints.select(_slot(F.col("hash"))).distinct().toLocalIterator():
        words[slot >> 6] |= 1 << (slot & 63)
    signed = (w - (1 << 64) if w >> 63 else w for w in words)
    return F.from_json(F.lit("[" + ",".join(map(str, signed)) + "]"), "array<bigint>")


def _shared(near: Column, at: Column, item_near: Column, item_at: Column, step: int, most: int) -> Column:
    """How many words agree from the given places on, going forward (``step`` 1) or back (-1)."""
    same = F.transform(
        F.sequence(F.lit(0), F.lit(most - 1)),
        lambda i: F.coalesce(
            F.when(at + i * step >= 0, F.get(near, at + i * step))
            == F.when(item_at + i * step >= 0, F.get(item_near, item_at + i * step)),
            F.lit(False),
        ),
    )
    return F.array_position(F.array_append(same, F.lit(False)), False).cast("int") - 1


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in passages of ``benchmark``.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the test set; other columns are ignored.  Returns doc_id, n_words, n_hit
    (words inside an occurrence of 13 consecutive words of an item, or of a
    whole shorter item), items (ids of the items found, as sorted strings) and
    contaminated (some word is hit, and at least one in twenty).

    A null or empty text has no words and is clean; an item without words
    matches nothing; an empty test set leaves every document clean.  Rows that
    repeat a doc_id give one row together.  Repeated items, and items that share
    an id, count once.  An item without an id hits words, but is not listed.
    """
    items = _item_prints(benchmark.select("item_id", "text")).persist()
    try:
        n_prints, sizes = items.agg(F.count("*"), F.collect_set("size")).first()
        sieve = _sieve(items)
    finally:
        items.unpersist()

    def passed(grams: Column) -> Column:
        def hit(gram: Column) -> Column:
            slot = _slot(gram)
            return F.getbit(F.get(sieve, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1

        return F.filter(grams, hit)

    def prints_of(words: Column, hashes: Column, size: int) -> Column:
        if size:
            return _fingerprints(words, passed(_gram_hashes(hashes, size)), size)
        kept = let(_gram_hashes(hashes, GRAM), lambda all_: F.filter(passed(all_), lambda g: _kept(all_, g, WINDOW - GRAM + 1)))
        return _fingerprints(words, kept, 0)

    def read_words(words: Column) -> Column:
        prints = let(_word_hashes(words), lambda hashes: F.concat(*(prints_of(words, hashes, n) for n in sorted(sizes))))
        return F.struct(F.size(words).cast("bigint").alias("n_words"), prints.alias("prints"))

    if not sizes:
        return documents.groupBy("doc_id").agg(F.max(F.size(split_words(F.col("text")))).cast("bigint").alias("n_words")).select(
            "doc_id",
            "n_words",
            F.lit(0).cast("bigint").alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
            F.lit(False).alias("contaminated"),
        )

    read = documents.select("doc_id", let(split_words(F.col("text")), read_words).alias("d"))
    # The hashes stand in a column of their own, or each row made from one would carry them all.
    read = read.select("doc_id", "d.n_words", "d.prints")
    rows = read.select("doc_id", "n_words", F.explode_outer("prints").alias("p")).select(
        "doc_id", "n_words", "p.size", "p.hash", "p.place", "p.before", F.transform("p.near", lower_ascii).alias("near")
    )
    # Documents without a hash match nothing; a key of their own each keeps a join by shuffle from gathering them in one task.
    rows = rows.withColumns({"size": F.coalesce("size", F.lit(-1)), "hash": F.coalesce("hash", F.xxhash64("doc_id"))})
    pairs = rows.join(F.broadcast(items) if n_prints <= BROADCAST_ROWS else items, ["size", "hash"], "left")
    back = _shared(F.col("near"), F.col("before") - 1, F.col("item_near"), F.col("item_before") - 1, -1, WINDOW - GRAM)
    ahead = _shared(F.col("near"), F.col("before"), F.col("item_near"), F.col("item_before"), 1, WINDOW)
    spans = pairs.select("doc_id", "n_words", "item_id", "place", "need", back.alias("back"), ahead.alias("ahead"))
    shared = F.col("back") + F.col("ahead") >= F.col("need")
    span = F.struct((F.col("place") - F.col("back")).alias("start"), (F.col("place") + F.col("ahead") - 1).alias("last"))
    found = spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(shared, span)).alias("spans"),
        F.sort_array(F.collect_set(F.when(shared, F.col("item_id").cast("string")))).alias("items"),
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["last"]))))
    return found.select("doc_id", "n_words", F.size(covered).cast("bigint").alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )
