"""Toxicity scores by a factorization machine over hashed words.

A linear model adds up the weight of each word, so it cannot tell an insult next
to a mention of a group from the two apart.  A factorization machine also gives
each word a short vector; the product of two words' vectors is the weight of
their meeting in a text, so it learns such pairs without a weight for every pair.
Terms that tell nothing, alone or in company, are left out before fitting.

The model is fitted on a bounded sample of labelled texts.  Scoring runs over all
texts in Arrow batches, with the words hashed straight from the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.words import byte_blocks, hash_words, random_odd

TERMS = 1 << 16
FACTORS = 4
SAMPLE_ROWS = 12_000
EPOCHS = 40
BATCH = 256
#: A term tells something if its share of toxic texts is this many standard errors from the general share.
LEAST_SIGMA = 3.5
#: So many of the terms that most texts have are also judged in pairs.
COMMON = 2048
#: How much likelier, in twice the log-likelihood, a pair's labels must be by their own share than by those of its two terms.
#: Of two million pairs, chance alone exceeds this about once in fifty fits.
LEAST_GAIN = 32.0


def term_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of some texts, text by text, and the index of each text's first."""
    words, of_text = hash_words(data, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(of_text)).astype(np.uint64)
    pairs = np.unique(owner * np.uint64(TERMS) + words % np.uint64(TERMS))
    return (pairs % np.uint64(TERMS)).astype(np.int64), np.searchsorted(pairs // np.uint64(TERMS), np.arange(len(bounds)))


@dataclass
class FactorizationMachine:
    """Weights by term: ``bias``, ``linear`` and ``factors`` (a short vector each)."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each text, given as in :func:`term_rows`."""
        out = np.full(len(ends) - 1, self.bias)
        full = np.flatnonzero(np.diff(ends))
        if len(full):
            vectors = self.factors[terms]
            sums = np.add.reduceat(vectors, ends[full], axis=0)
            squares = np.add.reduceat(vectors * vectors, ends[full], axis=0)
            out[full] += np.add.reduceat(self.linear[terms], ends[full]) + 0.5 * (sums * sums - squares).sum(axis=1)
        return out

    def scores(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(terms, ends), -30, 30)))


def _take(terms: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(ends)[rows]
    new = np.concatenate([[0], np.cumsum(sizes)])
    return terms[np.arange(new[-1]) + np.repeat(ends[rows] - new[:-1], sizes)], new


def telling_terms(terms: np.ndarray, ends: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """For each possible term whether the labels of its texts differ from the rest by more than chance."""
    seen = np.bincount(terms, minlength=TERMS)
    toxic = np.bincount(terms, np.repeat(labels, np.diff(ends)), TERMS)
    return np.abs(toxic - share * seen) > LEAST_SIGMA * np.sqrt(np.maximum(seen, 3) * share * (1 - share))


def telling_pairs(terms: np.ndarray, ends: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """For each possible term whether it tells something together with another that the two do not tell alone.

    Alone, two terms add up: each moves the log-odds as its own texts do.  The
    number of texts and of toxic texts with both terms says where that fails.
    """
    seen = np.bincount(terms, minlength=TERMS)
    common = np.sort(np.argsort(-seen, kind="stable")[:COMMON])
    place = np.full(TERMS, -1)
    place[common] = np.arange(len(common))
    both, toxic = np.zeros((2, len(common), len(common)), np.float32)
    for start in range(0, len(labels), 1000):
        own, at = terms[ends[start] : ends[min(start + 1000, len(labels))]], np.diff(ends[start : start + 1001])
        rows, columns = np.repeat(np.arange(len(at)), at), place[own]
        has = np.zeros((len(at), len(common)), np.float32)
        has[rows[columns >= 0], columns[columns >= 0]] = 1
        both += has.T @ has
        bad = has[labels[start : start + 1000] > 0]
        toxic += bad.T @ bad
    # One more text of the usual share keeps the odds finite.
    n, t = np.diag(both) + 1, np.diag(toxic) + share
    own_odds = np.log(t / (n - t)) - np.log(share / (1 - share))
    expected = 1 / (1 + np.exp(-(own_odds[:, None] + own_odds + np.log(share / (1 - share)))))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, toxic * np.log(toxic / (both * expected)), 0)
        gain += np.where(both > toxic, (both - toxic) * np.log((both - toxic) / (both * (1 - expected))), 0)
    np.fill_diagonal(gain, 0)
    found = np.zeros(TERMS, bool)
    found[common[(2 * gain > LEAST_GAIN).any(axis=1)]] = True
    return found


def fit(terms: np.ndarray, ends: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 1.0, decay: float = 2e-3) -> FactorizationMachine:
    """Fits the log loss by mini-batches with a step size of its own for each weight (AdaGrad)."""
    rng = np.random.default_rng(7)
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    usual = telling_terms(terms, ends, labels, share) | telling_pairs(terms, ends, labels, share)
    terms, ends = terms[usual[terms]], np.concatenate([[0], np.cumsum(usual[terms])])[ends]
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(TERMS), rng.normal(0, 0.01, (TERMS, FACTORS)) * usual[:, None])
    past_linear, past_factors = np.full(TERMS, 1e-2), np.full((TERMS, FACTORS), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            own, at = _take(terms, ends, rows)
            error = (model.scores(own, at) - labels[rows]) / len(rows)
            per_term = np.repeat(error, np.diff(at))
            touched, code = np.unique(own, return_inverse=True)
            model.bias -= rate * float(error.sum())
            gradient = np.bincount(code, per_term, len(touched)) + decay * model.linear[touched] / len(rows)
            vectors = model.factors[own]
            owner = np.repeat(np.arange(len(rows)), np.diff(at))
            sums = np.stack([np.bincount(owner, vectors[:, f], len(rows)) for f in range(FACTORS)], axis=1)
            pull = per_term[:, None] * (sums[owner] - vectors)
            bend = np.stack([np.bincount(code, pull[:, f], len(touched)) for f in range(FACTORS)], axis=1)
            bend = bend + decay * model.factors[touched] / len(rows)
            past_linear[touched] += gradient**2
            past_factors[touched] += bend**2
            model.linear[touched] -= rate * gradient / np.sqrt(past_linear[touched]) * usual[touched]
            model.factors[touched] -= 0.2 * rate * bend / np.sqrt(past_factors[touched]) * usual[touched, None]
    return model


def labelled_texts(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of the documents (``doc_id``, ``text``) for at most ``sample_rows`` labels (``doc_id``, ``label``).

    The labels are chosen evenly by hash before any text is read, and sent to all
    tasks, so no text is shuffled however many documents there are.  Labels with
    a null in either column, or without a document, are left out.
    """
    chosen = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows)
    return documents.join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_on(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """A model for ``text`` and ``label`` (0 or 1), fitted on at most ``sample_rows`` rows spread evenly by hash.

    Rows with a null label are left out; a null text has no words.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in byte_blocks(batch.column("text")):
                terms, ends = term_rows(data, bounds)
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), terms.astype(np.int32))
                yield pa.record_batch([batch.column("label").slice(first, after - first), lists], names=["label", "terms"])

    chosen = labelled.where("label is not null").orderBy(F.xxhash64("text"), "label").limit(sample_rows)
    rows = chosen.select("text", F.col("label").cast("int")).mapInArrow(read, "label int, terms array<int>").toArrow()
    lists = rows.column("terms").combine_chunks()
    sizes = np.array([len(x) for x in lists], np.int64)
    terms = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit(terms, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), rows.column("label").to_numpy().astype(float))


def score_texts(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """All columns of ``documents`` and ``toxicity``: the chance, from 0 to 1, that ``text`` is toxic.

    Only the text counts.  A null or empty text gets the share of toxic texts
    in general.  Equal texts get equal scores.  A column named ``toxicity`` is
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("toxicity")
    at = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(*term_rows(data, bounds)) for _, _, data, bounds in byte_blocks(batch.column(at))]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])

    return documents.mapInArrow(score, documents.withColumn("toxicity", F.lit(0.0)).schema)
