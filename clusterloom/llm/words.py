"""Words of a text: runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased.

Two forms of the same rule.  The Column expressions keep a job inside the JVM.
The NumPy functions hash the words of a whole Arrow batch at once, straight
from its UTF-8 bytes, for jobs that work in Python anyway.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True


def split_words(text: Column) -> Column:
    """The words of ``text`` as written, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once for the row however often ``body`` uses it.

    A value that a lambda refers to would otherwise be computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that near numbers come out far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers for a seed."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def byte_blocks(texts: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, row after the last, their bytes, and where each starts.

    A null counts as an empty text.  A text longer than ``most`` gets a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, after, data[ends[row] : ends[after]], ends[row : after + 1] - ends[row]
        row = after


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, the mask of word bytes, and the byte at which each word starts."""
    data = _TO_LOWER[data]
    inside = _IS_WORD[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    fresh[heads] = inside[heads]
    return data, inside, np.flatnonzero(fresh)


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of some texts, and the index of each text's first word (with one past the end)."""
    data, inside, starts = find_words(data, bounds)
    of_text = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), of_text
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    place = at - np.repeat(starts, np.diff(np.append(first, len(at))))
    weights = random_odd(int(place.max()) + 1, 1)
    return mix(np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * weights[place], first)), of_text
