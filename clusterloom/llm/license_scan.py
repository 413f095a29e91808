"""License scan: short license notices in texts, also when slightly misspelt.

A notice may differ from its phrase by a few characters.  If it holds at most
``e`` edits, then one of ``e + 1`` pieces of the phrase stands in it unchanged
(the pigeonhole principle).  So the texts are searched for the pieces first,
which is a plain string search, and only the surroundings of a piece are matched
with a bounded number of errors, which confirms the edits and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clusterloom.llm.words import byte_blocks, find_words

#: Phrases to find and the label of each.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MAX_EDITS = 2
words_of = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
_RESULT = "n_words long, exact array<struct<word:int,label:string>>, near array<struct<start:int,end:int,edits:int,label:string>>"


@cache
def _exact(phrase: str) -> regex.Pattern:
    """The phrase's words one after another, with anything between them that is not part of a word."""
    return regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+".join(map(regex.escape, phrase.encode().split())))


@cache
def _pieces(phrase: str, edits: int) -> regex.Pattern:
    """Any of ``edits + 1`` pieces of the phrase, about equally long."""
    cuts = [round(i * len(phrase) / (edits + 1)) for i in range(edits + 2)]
    return regex.compile(b"|".join(regex.escape(phrase[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)))


@cache
def _fuzzy(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(rf"(?b)\b(?:{regex.escape(phrase)}){{e<={edits}}}\b")


def _misspelt(word: str, given: str) -> bool:
    """Whether ``given`` is likely meant for ``word``.

    Almost any other short word is two edits away, so in words of up to three letters only neighbours may be swapped.
    Longer ones may have one letter wrong, from eight letters on two.
    """
    if len(word) > 3:
        return bool(_fuzzy(word, 1 if len(word) < 8 else 2).fullmatch(given))
    wrong = [i for i, (a, b) in enumerate(zip(word, given, strict=False)) if a != b]
    swapped = len(wrong) == 2 and wrong[1] == wrong[0] + 1 and sorted(word) == sorted(given)
    return word == given or swapped


def _same_notice(phrase: str, found: str) -> bool:
    """Whether each word of ``found`` may be a misspelling of the phrase's, or only the spaces differ."""
    own, given = phrase.split(), words_of(found)
    return "".join(own) == "".join(given) or (len(own) == len(given) and all(map(_misspelt, own, given)))


def near_matches(text: bytes, phrase: str, edits: int) -> list[tuple[int, int, int]]:
    """Start and end in bytes, and number of edits, of each place where ``phrase`` stands misspelt by at most ``edits`` edits.

    ``text`` is UTF-8 with A-Z lower-cased.  Matches begin and end at the edge of a word and don't overlap.
    """
    reach, spans = len(phrase) + edits, []
    for seed in _pieces(phrase, edits).finditer(text, overlapped=True):
        a, b = max(0, seed.start() - reach), min(len(text), seed.end() + reach)
        if spans and a <= spans[-1][1]:
            spans[-1][1] = b
        else:
            spans.append([a, b])
    found = []
    for a, b in spans:
        while a and text[a] & 0xC0 == 0x80:
            a -= 1
        while b < len(text) and text[b] & 0xC0 == 0x80:
            b += 1
        part = text[a:b].decode()
        for m in _fuzzy(phrase, edits).finditer(part):
            if not _same_notice(phrase, m[0]):
                continue
            start = a + len(part[: m.start()].encode())
            found.append((start, start + len(m[0].encode()), sum(m.fuzzy_counts)))
    return found


def _scan(data: np.ndarray, bounds: np.ndarray, notices: Mapping[str, str], edits: int) -> Iterator[tuple]:
    """For each text: number of words, exact places and near matches."""
    data, inside, starts = find_words(data, bounds)
    whole = data.tobytes()
    n_words = np.diff(np.searchsorted(starts, bounds))
    exact: dict[int, list] = {}
    near: dict[int, list] = {}
    for phrase, label in notices.items():
        for m in _exact(phrase).finditer(whole):
            row = int(np.searchsorted(bounds, m.start(), "right")) - 1
            at = int(np.searchsorted(starts, m.start()))
            whole_words = at < len(starts) and starts[at] == m.start() and (m.end() == bounds[row + 1] or not inside[min(m.end(), len(inside) - 1)])
            if whole_words and m.end() <= bounds[row + 1]:
                word = at - int(np.searchsorted(starts, bounds[row]))
                exact.setdefault(row, []).append({"word": word, "label": label})
        rows = {int(np.searchsorted(bounds, m.start(), "right")) - 1 for m in _pieces(phrase, edits).finditer(whole)}
        for row in rows:
            text = whole[bounds[row] : bounds[row + 1]]
            for start, end, n in near_matches(text, phrase, edits):
                at = len(text[:start].decode())
                near.setdefault(row, []).append({"start": at, "end": at + len(text[start:end].decode()), "edits": n, "label": label})
    for row, n in enumerate(n_words):
        yield int(n), sorted(exact.get(row, []), key=lambda x: (x["word"], x["label"])), near.get(row, [])


def find_notices(documents: DataFrame, notices: Mapping[str, str] = NOTICES, edits: int = MAX_EDITS) -> DataFrame:
    """Per document, the license notices in its text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    n_words, exact (the first word, from 0, and the label of each place where a
    phrase's words stand one after another) and near (start and end in code
    points, edits and label of each place that misspells a phrase by up to ``edits``
edits; "its license" is no misspelling of "mit license").
    Upper and lower case A-Z are the same.  A null or empty text has no words and
    no notices.  Each row is searched for itself, so repeated rows agree.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in byte_blocks(batch.column(1)):
                rows = list(_scan(data, bounds, notices, edits))
                n_words, exact, near = zip(*rows, strict=True)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, after - first),
                        pa.array(n_words, pa.int64()),
                        pa.array(exact, pa.list_(pa.struct([("word", pa.int32()), ("label", pa.string())]))),
                        pa.array(
                            near,
                            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32()), ("label", pa.string())])),
                        ),
                    ],
                    names=["doc_id", "n_words", "exact", "near"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {_RESULT}")
