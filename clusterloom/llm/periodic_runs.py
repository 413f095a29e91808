"""Stretches of a text that repeat themselves: the same words again and again.

A run is a stretch of words in which every word equals the one ``period`` words
before it, as in a page trapped in a loop.  At least two whole periods must
stand there, and no neighbouring word may extend the run.

Periods are searched in doubling ranges.  For a range from P to 2P the text is cut
into blocks of P/2 words; a run of such a period holds a block whole, with its copy
one period on.  So each block is slid over the words after it: the sum of squared
differences, with words as numbers, is zero exactly where the block occurs again.
The sums for all places come from one convolution, by number-theoretic transforms
in whole numbers.  The distances found are seeds, which are then extended to full
runs and compared word by word.

All texts of a batch are searched as one row of numbers.  Equal words of different
texts have different numbers, so nothing matches across texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.words import byte_blocks

#: Words of the shortest run.
SHORTEST = 12
#: 15 * 2**27 + 1, a prime with roots of unity for transforms of up to 2**27 numbers; 31 generates all of them.
PRIME, GENERATOR = 2013265921, 31
#: Numbers transformed at a time.
AT_ONCE = 1 << 20
split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a ``size``-th root of unity."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    step = pow(root, -1, PRIME) if inverse else root
    out = np.ones(max(size // 2, 1), np.uint64)
    known = 1
    while known < len(out):
        out[known : 2 * known] = out[:known] * np.uint64(pow(step, known, PRIME)) % np.uint64(PRIME)
        known *= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    p, (n, size) = np.uint64(PRIME), rows.shape
    while size > 1:
        half = rows.reshape(n, -1, 2, size // 2)
        a, b = half[:, :, 0], half[:, :, 1]
        rows = np.stack([(a + b) % p, (a + p - b) % p * _roots(size, False) % p], axis=2)
        size //= 2
    return rows.reshape(n, -1)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undoes :func:`transform`."""
    p, (n, length) = np.uint64(PRIME), rows.shape
    size = 2
    while size <= length:
        half = rows.reshape(n, -1, 2, size // 2)
        a, b = half[:, :, 0], half[:, :, 1] * _roots(size, True) % p
        rows = np.stack([(a + b) % p, (a + p - b) % p], axis=2)
        size *= 2
    return rows.reshape(n, length) * np.uint64(pow(length, -1, PRIME)) % p


def occurrences(codes: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block occurs again: its start and the distance, from ``nearest`` to ``farthest``.

    ``codes`` must go on for ``farthest + block`` numbers after each start.  A
    sum that is zero only modulo the prime may be among them, and none is missed.
    """
    width = farthest - nearest + block
    size = 1 << (width - 1).bit_length()
    p = np.uint64(PRIME)
    squares = np.concatenate([[0], np.cumsum(codes * codes % p, dtype=np.uint64)])
    found = []
    for i in range(0, len(starts), max(AT_ONCE // size, 1)):
        own = starts[i : i + max(AT_ONCE // size, 1)]
        blocks, windows = np.zeros((len(own), size), np.uint64), np.zeros((len(own), size), np.uint64)
        # The block backwards, so that the convolution lines it up with the window.
        blocks[:, :block] = codes[own[:, None] + np.arange(block - 1, -1, -1)]
        windows[:, :width] = codes[own[:, None] + nearest + np.arange(width)]
        product = transform_back(transform(blocks) * transform(windows) % p)[:, block - 1 : width]
        at = own[:, None] + np.arange(nearest, farthest + 1)
        both = squares[own + block] - squares[own]
        both = (both[:, None] + squares[at + block] - squares[at]) % p
        row, distance = np.nonzero(both == 2 * product % p)
        found.append((own[row], distance + nearest))
    return np.concatenate([x for x, _ in found]), np.concatenate([d for _, d in found])


class Stretches:
    """Prefix hashes of a row of numbers, to measure for many places at once how far two stretches agree.

    Equal stretches always have equal hashes.  Unequal ones may too, if hardly
    ever, so a measured length is never too short.
    """

    PRIMES = ((2147483647, 1103515245), (2147483629, 1812433253))

    def __init__(self, codes: np.ndarray):
        self.size, self.tables = len(codes), []
        for prime, base in self.PRIMES:
            powers, known = np.ones(len(codes) + 1, np.uint64), 1
            while known < len(powers):
                more = min(known, len(powers) - known)
                powers[known : known + more] = powers[:more] * np.uint64(pow(base, known, prime)) % np.uint64(prime)
                known *= 2
            sums = np.cumsum(codes % np.uint64(prime) * powers[:-1] % np.uint64(prime), dtype=np.uint64)
            self.tables.append((np.uint64(prime), powers, np.concatenate([[0], sums]).astype(np.uint64)))

    def equal(self, a: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` numbers from ``a`` on equal those ``distance`` later; false where they leave the row."""
        inside = (a >= 0) & (a + distance + length <= self.size)
        a = np.where(inside, a, 0)
        b = np.where(inside, a + distance, 0)
        good = inside.copy()
        for prime, powers, sums in self.tables:
            end_a, end_b = np.where(inside, a + length, 0), np.where(inside, b + length, 0)
            first, second = (sums[end_a] - sums[a]) % prime, (sums[end_b] - sums[b]) % prime
            good &= first * powers[np.where(inside, distance, 0)] % prime == second
        return good

    def agree(self, a: np.ndarray, distance: np.ndarray, most: int, back: bool = False) -> np.ndarray:
        """How many numbers from ``a`` on, or before it, equal those ``distance`` later; ``most`` is the largest answer."""
        length = np.zeros(len(a), np.int64)
        step = 1 << most.bit_length()
        while step := step // 2:
            length += step * self.equal(a - length - step if back else a + length, distance, step)
        return length


def _recurring(codes: np.ndarray) -> np.ndarray:
    """How far each number's next occurrence is, or the row's length if there is none."""
    order = np.argsort(codes, kind="stable")
    out = np.full(len(codes), len(codes), np.int64)
    same = codes[order[1:]] == codes[order[:-1]]
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def _exact(codes: np.ndarray, start: int, period: int, end: int) -> tuple[int, int]:
    """The stretch around ``start`` in which each number equals the one ``period`` later, word by word.

    ``start`` and ``end`` bound a block known to match.
    """

    def ahead(a: np.ndarray, b: np.ndarray) -> int:
        size, done = 64, 0
        while done < len(b):
            unequal = np.flatnonzero(a[done : done + size][: len(b) - done] != b[done : done + size])
            if len(unequal):
                return done + int(unequal[0])
            done, size = done + size, size * 2
        return len(b)

    right = ahead(codes[end:], codes[end + period :])
    left = ahead(codes[:start][::-1], codes[: start + period][::-1][: start])
    return start - left, end + right + period


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a row of numbers, as (start, length, period), in order.

    ``longest`` is the length of the longest text within the row.
    """
    runs: dict[tuple[int, int], int] = {}
    if len(codes) < SHORTEST:
        return np.zeros((0, 3), np.int64)
    next_one = _recurring(codes)
    stretches = None
    nearest, farthest, block = 1, 7, 3
    while 2 * nearest <= longest:
        # A block can only occur again if each of its words does; this rules out most blocks of ordinary text.
        starts = np.arange(0, len(codes) - block + 1, block)
        farthest_next = np.maximum.reduceat(next_one, starts)
        if len(codes) % block:
            farthest_next[-1] = next_one[starts[-1] : starts[-1] + block].max()
        # Inside a run of a much shorter period, a block occurs at the multiples of that period, which say nothing new.
        until = _known_until(runs, block, len(starts))
        open_ = (farthest_next <= farthest) & (starts + farthest + block > until)
        if open_.any():
            padded = np.concatenate([codes, np.zeros(farthest + block, codes.dtype)])
            starts, periods = occurrences(padded, starts[open_], block, nearest, farthest)
            new = starts + periods + block > until[starts // block]
            starts, periods = starts[new], periods[new]
            stretches = stretches or Stretches(codes)
            _extend(codes, stretches, starts, periods, block, runs)
        nearest, block = farthest + 1, (farthest + 1) // 2
        farthest = 2 * nearest - 1
    found = np.array([(start, end - start, period) for (start, end), period in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _known_until(runs: dict[tuple[int, int], int], block: int, blocks: int) -> np.ndarray:
    """For each block the end of the run around it whose period is at most half a block, or 0; there is one at most."""
    until = np.zeros(blocks, np.int64)
    for (start, end), period in runs.items():
        if 2 * period <= block:
            until[-(-start // block) : end // block] = end
    return until


def _extend(codes: np.ndarray, stretches: Stretches, starts: np.ndarray, periods: np.ndarray, block: int, runs: dict[tuple[int, int], int]) -> None:
    """Adds to ``runs`` the runs that hold a block and its copy; shorter periods must be known already."""
    if not len(starts):
        return
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    # Neighbouring blocks with one distance lie in one stretch, which ends within a block's length on either side.
    joined = (np.diff(starts) == block) & (np.diff(periods) == 0)
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    last = np.append(first[1:], len(starts)) - 1
    begin, end, periods = starts[first], starts[last] + block, periods[first]
    left = begin - stretches.agree(begin, periods, block, back=True)
    right = end + stretches.agree(end, periods, block) + periods
    enough = right - left >= np.maximum(2 * periods, SHORTEST)
    for a, b, start, stop, period in zip(*(x[enough].tolist() for x in (left, right, begin, end, periods))):
        known = runs.get((a, b))
        # A run of a shorter period also repeats at each multiple of it.
        if known is None or period % known:
            if (codes[start:stop] == codes[start + period : stop + period]).all():
                a, b = _exact(codes, start, period, stop)
                if b - a >= max(2 * period, SHORTEST):
                    runs.setdefault((a, b), period)


def number_words(texts: list[str]) -> tuple[list[list[str]], np.ndarray]:
    """The words of each text, and a number for each, from 1; equal words have one number within a text only."""
    words, codes, before = [split_words(t) for t in texts], [], 1
    for own in words:
        number = defaultdict(count(before).__next__)
        codes += map(number.__getitem__, own)
        before += len(number)
    return words, np.array(codes, np.uint64)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds start, length and period of each run of ``text``, counted in
    words from 0 and ordered by start, then period.  ``collapsed`` is the text
    with one space between words and each run cut to its first period; a word
    stays unless some run holds it after that.  Words are what stands between
    blanks, tabs and line ends, compared as written.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Each row is judged for itself.  Columns with the three new names are
    replaced.
    """
    documents = documents.drop("n_words", "runs", "collapsed")
    at = documents.columns.index("text")
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, _, _ in byte_blocks(batch.column(at)):
                part = batch.slice(first, after - first)
                words, codes = number_words([t or "" for t in part.column(at).to_pylist()])
                ends = np.cumsum([0, *map(len, words)])
                runs = find_runs(codes, max(map(len, words)))
                marks = np.zeros(len(codes) + 1, np.int64)
                np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
                np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(marks[:-1]) == 0
                text = [" ".join(w for w, s in zip(own, stays[a:b].tolist()) if s) for own, a, b in zip(words, ends, ends[1:])]
                owner = np.searchsorted(runs[:, 0], ends).astype(np.int32)
                runs[:, 0] -= np.repeat(ends[:-1], np.diff(owner))
                lists = pa.ListArray.from_arrays(owner, pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run_type)))
                new = [pa.array(np.diff(ends)), lists, pa.array(text, pa.string())]
                yield pa.record_batch([*part.columns, *new], names=[*batch.schema.names, "n_words", "runs", "collapsed"])

    new = {
        "n_words": F.lit(None).cast("bigint"),
        "runs": F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>"),
        "collapsed": F.lit(None).cast("string"),
    }
    return documents.mapInArrow(search, documents.withColumns(new).schema)
