"""Byte-pair encoding by speculation: guess each word's tokens, verify the guess, merge only where it fails.

Byte-pair encoding joins symbols in the order of a merge list, which takes a loop
for each word.  Taking the longest token that fits, again and again, is much
faster and mostly gives the same tokens.  A sequence of tokens is what the merges
would give exactly if every two neighbours are: undoing the merges of both at
their common edge must never meet a pair that would have been merged before.
That test runs for all neighbouring pairs of a batch at once.  Only words that
fail it go through the merges.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterloom.llm.words import byte_blocks

#: Words whose tokens a task keeps at a time; beyond it the memory starts anew.
KNOWN_WORDS = 200_000
#: Texts decoded at a time.
DECODED_ROWS = 256
#: Letters of a word that is merged by itself.
LONG = 100
#: Letters by which tokens are looked up for their possible lengths.
HEAD = 3
beyond_latin = regex.compile("[^\\x00-\u036F]").search


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters, extra = [""] * 256, 0
    for b in range(256):
        letters[b] = chr(b if b in plain else 0x100 + extra)
        extra += b not in plain
    return letters


class Codec:
    """Encoder and decoder for a tokenizer file with byte-level BPE and a suffix at the end of words."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the JSON text of a ``tokenizers`` file."""
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.letters = dict(enumerate(_byte_letters()))
        lengths: dict[str, set[int]] = {}
        for token in self.vocabulary:
            for n in range(1, HEAD + 1):
                if n == HEAD or n == len(token):
                    lengths.setdefault(token[:n], set()).add(len(token))
        self.lengths = {head: sorted(n, reverse=True) for head, n in lengths.items()}
        self._index_merges([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        self._forget()

    def _index_merges(self, merges: list[tuple[str, str]]) -> None:
        size = 1 + max(self.vocabulary.values())
        self.rank = {(self.vocabulary[a], self.vocabulary[b]): (i, self.vocabulary[a + b]) for i, (a, b) in enumerate(merges)}
        self.size = size
        self.merged = np.fromiter((c for _, c in self.rank.values()), np.int64, len(self.rank))
        made = np.full(size, -1, np.int64)  # the merge that makes a token; single symbols have none
        self.left, self.right = np.arange(size), np.arange(size)
        for (a, b), (i, c) in self.rank.items():
            if made[c] < 0:
                made[c], self.left[c], self.right[c] = i, a, b
        self.made = made
        pairs = np.array([a * size + b for a, b in self.rank], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_rank = pairs[order], np.array([i for i, _ in self.rank.values()], np.int64)[order]

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place in the merge list of each pair, or a number beyond the list."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], len(self.pairs))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each token of ``a`` and its right neighbour in ``b`` apart.

        Goes back in time: the later of the two tokens' last merges is undone, and the symbols then at the edge
        must not be a pair that comes before that merge.
        """
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        until = np.full(len(a), len(self.pairs), np.int64)
        while len(open_):
            met = self._merge_rank(a, b)
            # Of equal merges the leftmost is done first, so one that is also the left token's wins only if earlier.
            good[open_[met < until]] = False
            from_a, from_b = self.made[a], self.made[b]
            go = (met >= until) & ((from_a >= 0) | (from_b >= 0))
            a, b, open_, from_a, from_b = a[go], b[go], open_[go], from_a[go], from_b[go]
            undo_a = from_a > from_b
            # The right token's merge happens after one of the same rank across the edge, the left token's before it.
            until = np.where(undo_a, from_a, from_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def symbols(self, word: str) -> list[str]:
        """The word as byte letters, the last with the end-of-word suffix."""
        letters = list(word) if word.isalnum() and word.isascii() else list(word.encode().decode("latin-1").translate(self.letters))
        letters[-1] += self.suffix
        return letters

    def guess(self, word: str) -> list[int] | None:
        """The longest token that fits, again and again; none if some symbol is not in the vocabulary."""
        text, at, out = word + self.suffix if word.isalnum() and word.isascii() else "".join(self.symbols(word)), 0, []
        vocabulary, lengths, size = self.vocabulary, self.lengths, len(text)
        # The last letter and the suffix are one symbol, which no token may split.
        inner = size - len(self.suffix) - 1
        while at < size:
            end = 0
            for n in range(HEAD, 0, -1):
                for k in lengths.get(text[at : at + n], ()):
                    if (at + k <= inner or at + k == size) and text[at : at + k] in vocabulary:
                        end = at + k
                        break
                if end:
                    break
            else:
                return None
            out.append(vocabulary[text[at:end]])
            at = end
        return out

    def merge(self, words: list[str]) -> list[list[int]]:
        """The words' tokens by the merge list; symbols outside the vocabulary are left out.

        One merge for every word at a time, always the one that comes first in the list, and of equal ones the leftmost.
        """
        letters = [[self.vocabulary[s] for s in self.symbols(w) if s in self.vocabulary] for w in words]
        out = [self.merge_long(x) if len(x) > LONG else x for x in letters]
        letters = [x if len(x) <= LONG else [] for x in letters]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, letters), np.int64, len(words)))
        tokens = np.fromiter(chain.from_iterable(letters), np.int64, len(owner))
        none = len(self.pairs)

        def ranks(at: np.ndarray) -> np.ndarray:
            """The merge of each of these tokens with its right neighbour."""
            right = np.minimum(at + 1, len(tokens) - 1)
            return np.where((right > at) & (owner[right] == owner[at]), self._merge_rank(tokens[at], tokens[right]), none)

        rank = ranks(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            done = best == none
            if done.any():
                first = np.flatnonzero(np.concatenate([[True], owner[done][1:] != owner[done][:-1]]))
                for i, x in zip(owner[done][first].tolist(), np.split(tokens[done], first[1:]), strict=True):
                    out[i] = x.tolist()
                tokens, owner, rank, best = tokens[~done], owner[~done], rank[~done], best[~done]
            at = np.flatnonzero(rank == best)
            at = at[np.concatenate([[True], owner[at][1:] != owner[at][:-1]])] if len(at) else at
            tokens[at] = self.merged[rank[at]]
            tokens, owner, rank = (np.delete(x, at + 1) for x in (tokens, owner, rank))
            at = at - np.arange(len(at))
            at = np.concatenate([at, at[at > 0] - 1])
            rank[at] = ranks(at)
        return out

    def merge_long(self, tokens: list[int]) -> list[int]:
        """As :meth:`merge` for one long word: the merges that are possible wait in a heap."""
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = enumerate(zip(tokens, tokens[1:], strict=False))
        heap = [(self.rank[pair][0], i, self.rank[pair][1], *pair) for i, pair in pairs if pair in self.rank]
        heapify(heap)
        while heap:
            _, i, new, a, b = heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                pair = (tokens[left], tokens[right]) if left >= 0 and right < n else None
                if pair in self.rank:
                    rank, made = self.rank[pair]
                    heappush(heap, (rank, left, made, *pair))
        return [t for t in tokens if t >= 0]

    def _forget(self) -> None:
        """Starts the memory anew: the number of each known word, and the tokens of all, one after another."""
        self.known = {text: i for i, text in enumerate(self.special)}
        self.tokens = np.array(list(self.special.values()), np.int32)
        self.ends = np.arange(len(self.special) + 1)

    def learn(self, words: list[str]) -> None:
        """Finds and keeps the tokens of new words."""
        guesses = [self.guess(w) or [] for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = owner[1:] == owner[:-1]
        pair, back = np.unique(flat[:-1][inner] * self.size + flat[1:][inner], return_inverse=True)
        wrong = sizes == 0
        wrong[owner[1:][inner][~self.compatible(pair // self.size, pair % self.size)[back]]] = True
        wrong = np.flatnonzero(wrong).tolist()
        for i, tokens in zip(wrong, self.merge([words[i] for i in wrong]), strict=True):
            guesses[i] = tokens
        sizes = np.fromiter(map(len, guesses), np.int64, len(words))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(guesses), np.int32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _words(self, text: str) -> list[str]:
        """The normalized words of a text without special tokens."""
        if beyond_latin(text):
            # The library's tables of letters may be of another Unicode version than Python's.
            text = self.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text)]
        return self.find_words((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())

    def _parts(self, text: str) -> list[str]:
        """The words of a text; special tokens that it spells out stand as they are."""
        if "<|" not in text:
            return self._words(text)
        at, out = 0, []
        for m in self.find_special.finditer(text):
            out += [*self._words(text[at : m.start()]), m[0]]
            at = m.end()
        return out + self._words(text[at:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after another, and where each text's begin (with one past the end)."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        parts = [self._parts(t) for t in texts]
        words = list(chain.from_iterable(parts))
        self.learn([w for w in set(words) if w not in self.known])
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.ends[number + 1] - self.ends[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.tokens[np.arange(ends[-1]) + np.repeat(self.ends[number] - ends[:-1], sizes)]
        return ids, ends[np.cumsum([0, *map(len, parts)])]


def token_texts(definition: str) -> list[str]:
    """The text of each token id of a ``tokenizers`` file."""
    spec = json.loads(definition)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = [""] * (1 + max(tokens.values()))
    for token, i in tokens.items():
        texts[i] = token
    return texts


@cache
def _codec(definition: str) -> Codec:
    return Codec(definition)


@cache
def _texts(definition: str) -> list[str]:
    return token_texts(definition)


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``documents`` and ``token_ids``, the ids of ``text``.

    ``tokenizer_file`` is read where the job is started; its text goes to the
    tasks.  The ids are those that the ``tokenizers`` library gives without
    adding special tokens.  A null or empty text has no ids.  Each row is encoded
    for itself.  A column named ``token_ids`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    documents = documents.drop("token_ids")
    at = documents.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            for first, after, _, _ in byte_blocks(batch.column(at)):
                part = batch.slice(first, after - first)
                ids, ends = codec.encode([t or "" for t in part.column(at).to_pylist()])
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(ends.astype(np.int32), ids)], names=[*batch.schema.names, "token_ids"])

    schema = documents.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return documents.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``: the texts of ``token_ids`` with a space between two; null for null."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = _texts(definition.value).__getitem__
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = (x.values for x in part.column(at))
                texts = [None if x is None else " ".join(map(text_of, x.to_numpy().tolist())) for x in ids]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(None).cast("string")).schema)
