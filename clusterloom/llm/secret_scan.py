"""Secret scan: credentials by their known forms, and other strings by their randomness.

Three forms are found by pattern: a value assigned to a name such as ``password``
or ``api_key``, access keys that start with ``AKIA``, and long hexadecimal
numbers.  Any other string of 20 characters or more that mixes letters and
digits is judged by the Shannon entropy of a window that slides along it; the
entropy is kept up to date from the counts of the one character that enters and
the one that leaves.  Known harmless parts are left out, and the rest of the string
is judged without them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.words import let

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings to judge by entropy.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: A string is judged in pieces of up to 200 characters, which bounds the work for each; they overlap, so every window lies in one.
PIECES = rf"(?=(.{{{WINDOW},200}})).{{1,{200 - WINDOW + 1}}}"
#: Bits a character from which a window counts as random, for hexadecimal digits and for all others.
LEAST_BITS = {"hex": 3.1, "mixed": 3.7}
#: Harmless parts of a string: UUIDs, and placeholder words with a window's length on either side.  The rest is judged.
HARMLESS = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    rf"|.{{0,{WINDOW}}}(?:example|sample|placeholder|xxxx|0000000|1234567).{{0,{WINDOW}}}"
)
#: A window's counts are kept as a string with a letter for each character from "+" to "z"; this letter stands for none.
NONE = "A"


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Start, kind and end of each match of ``pattern``, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        gaps = F.split(text, pattern)

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["match"])
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
        empty = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
        spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
        spans = F.filter(spans, lambda s: keep(s["match"])) if keep else spans
        return F.when(F.size(matches) == 0, empty).otherwise(spans)

    return let(found, placed)


def _random(candidate: Column) -> Column:
    """Whether some part of the string looks random, harmless parts left out."""
    pieces = lambda part: F.regexp_extract_all(part, F.lit(PIECES), F.lit(1))
    return F.exists(F.split(candidate, HARMLESS), lambda part: F.exists(pieces(part), _random_piece))


def _counted(window: Column, character: Column, by: int) -> Column:
    """The counts of ``window`` and their sum of n * log2(n) after one character entered (``by`` 1) or left (-1)."""
    weigh = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)))
    slot = F.ascii(character) - ord("+") + 1

    def changed(n: Column) -> Column:
        counts = F.overlay(window["counts"], F.char(n + by + ord(NONE)), slot, F.lit(1))
        return F.struct(counts.alias("counts"), (window["sum"] + F.get(weigh, n + by) - F.get(weigh, n)).alias("sum"))

    return let(F.ascii(F.substring(window["counts"], slot, F.lit(1))) - ord(NONE), changed)


def _random_piece(piece: Column) -> Column:
    """Whether some window of the string is as varied as a random one."""

    def step(state: Column, i: Column) -> Column:
        def moved(window: Column) -> Column:
            full = i >= WINDOW
            shorter = F.when(full, _counted(window, F.substring(piece, i - WINDOW + 1, F.lit(1)), -1)).otherwise(window)
            least = F.when(full, F.least(state["least"], window["sum"])).otherwise(state["least"])
            return F.struct(shorter.alias("window"), least.alias("least"))

        return let(_counted(state["window"], F.substring(piece, i, F.lit(1)), 1), moved)

    nothing = F.struct(F.lit(NONE * (ord("z") - ord("+") + 1)).alias("counts"), F.lit(0.0).alias("sum"))
    start = F.struct(nothing.alias("window"), F.lit(1e9).alias("least"))
    least = F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, step, lambda s: s["least"])
    bits = math.log2(WINDOW) - least / WINDOW
    mixed = F.regexp_like(piece, F.lit("[0-9]")) & F.regexp_like(piece, F.lit("[A-Za-z]"))
    enough = F.when(F.regexp_like(piece, F.lit("^([0-9a-f]+|[0-9A-F]+)$")), LEAST_BITS["hex"]).otherwise(LEAST_BITS["mixed"])
    return F.when(mixed, bits >= enough).otherwise(False)


def find_secrets(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` and ``secrets``: an array of (start, kind, end, match) by start, then kind.

    Takes ``text``.  ``kind`` is the place in ``KINDS``; ``start`` and ``end``
    (exclusive) count code points.  Matches of one kind don't overlap; those of
    two kinds may.  An assigned value needs 8 characters; a shorter one is
    skipped with its whole match.  A null or empty text has no secrets.
    Repeated rows are judged each for itself; an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    long_value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8
    found = F.concat(
        _matches(text, ASSIGN, "assign", long_value),
        _matches(text, ACCESS, "access"),
        _matches(text, HEX, "hex"),
        _matches(text, CANDIDATE, "entropy", _random),
    )
    return documents.withColumn("secrets", F.sort_array(found))
