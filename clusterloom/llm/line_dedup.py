"""Removal of passages of three or more lines, or of over 50 words, that occur earlier in the corpus.

Every three consecutive lines of a document form a window.  Windows are hashed
and grouped over the whole corpus; each repeated window keeps its first
occurrence, and the lines under all later ones are removed.  Windows overlap, so
a repeated passage of any length of three lines or more is covered whole.

A long passage may also stand inside one line, or be broken into lines elsewhere
in another copy.  So runs of 27 words form windows too, wherever lines end.  They
start at places that the words themselves fix: of every 25 consecutive word pairs
the one with the smallest hash.  Any 51 words in common hold such a run whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.groups import with_group
from clusterloom.llm.words import let
from clusterloom.session import materialize

WINDOW = 3
#: Words of the shortest passage that is found wherever its lines end.
PASSAGE = 51
#: Of this many word pairs squared, one starts a run; RUN words from there on lie within the passage.
STRIDE = 5
RUN = PASSAGE - STRIDE**2 + 1
_SPACE = " \t\r\f\u000b"
_PLACE = (1 << 28) - 1
#: The bits kept of the half of a window's hash that is counted; with the other half's 64 they still tell all windows apart.
_COUNTED = (1 << 40) - 1
#: Added to places that count words, which tells them from those that count lines.
IN_WORDS = 1 << 29


def _full_lines(lines: Column) -> Column:
    """The lines that are not blank, without outer spaces, each with its place ``at`` among all lines."""
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(_SPACE)).alias("line")))
    return F.filter(numbered, lambda x: x["line"] != "")


def _windows(lines: Column) -> Column:
    """104-bit hash and place of each window over the lines that are not blank; the place counts these lines only."""

    def over(full: Column) -> Column:
        def window(i: Column) -> Column:
            near = [F.get(full, i + j)["line"] for j in range(WINDOW)]
            # Absent lines count as nulls, which xxhash64 skips; the number of lines tells short documents apart.
            n = F.least(F.size(full), F.lit(WINDOW))
            return F.struct(F.xxhash64(n, *near).bitwiseAND(_COUNTED).alias("h1"), F.xxhash64(*reversed(near), n).alias("h2"), i.alias("first"))

        starts = F.sequence(F.lit(0), F.greatest(F.size(full) - WINDOW, F.lit(0)))
        return F.when(F.size(full) > 0, F.transform(starts, window))

    return let(_full_lines(lines), over)


def _runs(text: Column) -> Column:
    """104-bit hash and place of each chosen run of words; the place is marked by ``IN_WORDS``."""

    def least(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.least(h, *(F.get(hashes, i + step * j) for j in range(1, STRIDE))))

    def over(hashes: Column) -> Column:
        def run(i: Column) -> Column:
            # Two halves; Column expressions copy a slice slowly, so the words are named one by one.
            half = RUN // 2 + 1
            return F.struct(
                F.xxhash64(*(F.get(hashes, i + j) for j in range(half))).bitwiseAND(_COUNTED).alias("h1"),
                F.xxhash64(*(F.get(hashes, i + j) for j in range(half - 1, RUN))).alias("h2"),
                (i + IN_WORDS).alias("first"),
            )

        # The place in the lower bits tells equal pairs apart.
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)).bitwiseAND(~_PLACE).bitwiseOR(i.cast("bigint")))
        smallest = let(pairs, lambda x: let(least(x, 1), lambda y: least(y, STRIDE)))
        starts = F.transform(F.array_distinct(smallest), lambda x: x.bitwiseAND(_PLACE).cast("int"))
        return F.when(F.size(hashes) >= PASSAGE, F.transform(F.filter(starts, lambda i: i + RUN <= F.size(hashes)), run))

    # A split at one plain character needs no regular expression.  Most texts hold no other space than " " and line ends.
    plain = text
    for space in _SPACE[1:]:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    text = F.replace(F.when(text.rlike(f"[{_SPACE[1:]}]"), plain).otherwise(text), F.lit("\n"), F.lit(" "))
    return let(F.transform(F.array_remove(F.split(text, " "), ""), lambda w: F.xxhash64(w)), over)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document that repeats earlier passages, the places of the windows of lines and of the runs of words to remove (``doc_id``, ``windows``, ``runs``)."""
    none = F.array().cast("array<struct<h1:bigint,h2:bigint,first:int>>")
    both = F.concat(F.coalesce(_windows(F.split("text", "\n")), none), F.coalesce(_runs(F.col("text")), none))
    windows = documents.select("doc_id", F.inline(both)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Both uses below start at once; either would compute what the other has not yet stored.
        windows.count()
        # Most windows occur once.  Counting half of the hash finds the others; only they are compared in full and by place.
        repeated = with_group(windows, ["h1"], ["doc_id", "first"], {"n": F.count("*")}, "n > 1").drop("n")
        place = F.struct("doc_id", "first")
        later = with_group(materialize(repeated), ["h1", "h2"], ["doc_id", "first"], {"kept": F.min(place)}).where(place > F.col("kept"))
    finally:
        windows.unpersist()
    words = F.col("first") >= IN_WORDS
    return later.groupBy("doc_id").agg(
        F.collect_set(F.when(~words, F.col("first"))).alias("windows"),
        F.sort_array(F.collect_set(F.when(words, F.col("first") - IN_WORDS))).alias("runs"),
    )


def _without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the words of the runs at the sorted places ``runs``; all line ends stay."""

    def marks(start: Column, i: Column) -> Column:
        after = F.coalesce(F.get(runs, i + 1), start + RUN) - start
        return F.concat(F.array_repeat(F.lit(True), F.least(after, F.lit(RUN))), F.array_repeat(F.lit(False), F.greatest(after - RUN, F.lit(0))))

    gone = F.concat(F.array_repeat(F.lit(False), F.get(runs, F.lit(0))), F.flatten(F.transform(runs, marks)))
    # Each piece is a word with the space before it.
    pieces = F.split(text, f"(?<=[^{_SPACE}\n])(?=[{_SPACE}\n])")
    cut = lambda marked: F.transform(pieces, lambda p, i: F.when(F.get(marked, i), F.regexp_replace(p, "[^\n]+", "")).otherwise(p))
    return F.when(F.size(runs) > 0, F.array_join(let(gone, cut), "")).otherwise(text)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that occurred earlier.

    Takes ``doc_id`` and ``text``; all other columns pass through.  Adds
    n_lines, and removed_lines: the places, from 0, of the lines taken out whole.
    "Earlier" is by doc_id, then by place in the text.  Lines are compared
    without outer spaces; blank lines are skipped over and never removed.  A
    document of one or two lines is one window, so its lines are removed only if
    another document consists of the same lines or they repeat a long passage.

    Words of a passage of over 50 words are also removed from within lines, up
    to 24 words at either end of it excepted; the rest of such a line stays.
    Passages of 27 words or more may be found, shorter ones never.  Everything
    removed still stands somewhere earlier in the corpus.

    All rows are kept, also those left without a line; their text is then
    empty.  A null text stays null, with null n_lines.  Rows that repeat a
    doc_id count as one document: the same places are removed from each, as far
    as it has them.  A null doc_id counts as the first, and its rows stay as
    they are.
    """
    # One name longer than all others holds what is found.
    new = "_" * (1 + max(map(len, documents.columns)))
    found = repeated_passages(documents).select(F.struct("doc_id", "windows", "runs").alias(new))
    joined = documents.join(found, documents["doc_id"] == found[new]["doc_id"], "left")
    lines = F.split("text", "\n")

    def edit(old: Column, left: Column) -> Column:
        blank = lambda line: F.btrim(line, F.lit(_SPACE)) == ""
        emptied = F.filter(F.sequence(F.lit(0), F.size(old) - 1), lambda i: blank(F.get(left, i)) & ~blank(F.get(old, i)))
        covered = let(_full_lines(old), lambda full: F.flatten(F.transform(F.col(new)["windows"], lambda i: F.transform(F.slice(full, i + 1, F.lit(WINDOW)), lambda x: x["at"]))))
        removed = F.sort_array(F.array_union(covered, emptied))
        return let(removed, lambda r: F.struct(r.alias("removed"), _without(left, r).alias("text")))

    edited = let(lines, lambda old: let(F.split(_without_runs(F.col("text"), F.col(new)["runs"]), "\n"), lambda left: edit(old, left)))
    joined = joined.withColumn(new, F.when(F.col(new).isNotNull() & F.col("text").isNotNull(), edited))
    return joined.withColumns(
        {
            "n_lines": F.when(F.col("text").isNotNull(), F.size(lines)),
            "removed_lines": F.coalesce(F.col(new)["removed"], F.array().cast("array<int>")),
            "text": F.coalesce(F.col(new)["text"], F.col("text")),
        }
    ).drop(new)


def _without(lines: Column, removed: Column) -> Column:
    """The lines joined again, without those at the sorted places ``removed``: the runs between these places."""

    def run(before: Column, i: Column) -> Column:
        end = F.least(F.coalesce(F.get(removed, i), F.size(lines)), F.size(lines))
        return F.slice(lines, before + 2, F.greatest(end - before - 1, F.lit(0)))

    return F.array_join(F.flatten(F.transform(F.concat(F.array(F.lit(-1)), removed), run)), "\n")
