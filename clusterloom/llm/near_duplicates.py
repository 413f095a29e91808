"""Near-duplicate documents: a Jaccard join on word 5-grams by banded MinHash.

Each text gets a MinHash signature of its 5-grams, cut into bands.  Texts that
agree in a whole band are candidates; the number of bands and of rows in a band
follow from the recall wanted at the threshold.  Candidates are verified on their
full sets of 5-grams.

Equal texts are one text from the start.  Within a group of candidates no list of
pairs is made: texts are compared block by block as matrices, and each task
returns a row for each text, with the number of its partners and one link that
holds its class together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.components import connected_components
from clusterloom.llm.groups import with_group
from clusterloom.llm.words import byte_blocks, hash_words, mix, random_odd
from clusterloom.session import materialize

GRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 150
#: Texts in a block of a candidate group; two blocks are compared at a time.
BLOCK = 512
#: 5-grams compared at a time within two blocks.
COLUMNS = 4096


def band_layout(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows in a band: the longest bands that still find pairs at the threshold with the recall wanted.

    A pair agrees in a band of ``r`` rows with chance ``s ** r``, so ``b`` bands miss it with ``(1 - s ** r) ** b``.
    """
    fits = [(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))]
    for rows in range(2, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows > most_hashes:
            break
        fits.append((rows, bands))
    return fits[-1][1], fits[-1][0]


def gram_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word 5-grams of some texts, and the index of each text's first.

    A text of one to four words has one gram, of all its words.
    """
    words, of_text = hash_words(data, bounds)
    counts = np.diff(of_text)
    weights = random_odd(GRAM, 2)
    padded = np.concatenate([words, np.zeros(GRAM, np.uint64)])
    all_grams = sum(padded[i : i + len(words)] * weights[i] for i in range(GRAM)) if len(words) else words
    short = np.flatnonzero((counts > 0) & (counts < GRAM))
    for row in short:
        own = words[of_text[row] : of_text[row + 1]]
        all_grams[of_text[row]] = (own * weights[: len(own)]).sum() + np.uint64(len(own))
    n_grams = np.where(counts >= GRAM, counts - GRAM + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(n_grams)])
    at = np.arange(ends[-1]) + np.repeat(of_text[:-1] - ends[:-1], n_grams)
    return mix(all_grams[at]), ends


def band_hashes(grams: np.ndarray, ends: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """For each text with grams a row of ``bands`` hashes, each of ``rows`` minima."""
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(full), bands), np.uint64)
    if not len(full):
        return out
    starts, weigh = ends[full], random_odd(rows, 3)
    for i, factor in enumerate(random_odd(bands * rows, 4)):
        least = np.minimum.reduceat(grams * factor, starts)
        out[:, i // rows] += mix(least) * weigh[i % rows]
    return mix(out)


def signatures(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, a 128-bit hash of the text (``t1``, ``t2``) and its band hashes; texts without words are left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in byte_blocks(batch.column("text")):
                grams, ends = gram_hashes(data, bounds)
                full = np.flatnonzero(np.diff(ends))
                found = band_hashes(grams, ends, bands, rows).view(np.int64)
                offsets = np.arange(len(full) + 1, dtype=np.int32) * bands
                kept = batch.slice(first, after - first).select(["doc_id", "t1", "t2"]).take(pa.array(full))
                yield pa.record_batch([*kept.columns, pa.ListArray.from_arrays(offsets, found.ravel())], names=["doc_id", "t1", "t2", "bands"])

    keyed = documents.select("doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"), "text")
    return keyed.mapInArrow(sign, "doc_id long, t1 long, t2 long, bands array<long>")


def _gram_sets(texts: DataFrame) -> DataFrame:
    """The sorted distinct 5-gram hashes of ``text``, in its place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in byte_blocks(batch.column("text")):
                grams, ends = gram_hashes(data, bounds)
                sets = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(ends, ends[1:], strict=False)]
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                part = batch.slice(first, after - first).select(names)
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, np.concatenate(sets))], names=[*names, "grams"])

    names = [c for c in texts.columns if c != "text"]
    return texts.mapInArrow(read, texts.withColumn("grams", F.lit(None).cast("array<long>")).drop("text").schema)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of elements that each set on the left has in common with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    flat = np.concatenate([*left, *right])
    _, code, times = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    common = np.flatnonzero(times > 1)
    renamed = np.full(len(times), -1)
    renamed[common] = np.arange(len(common))
    code = renamed[code]
    owner, code = owner[code >= 0], code[code >= 0]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    for start in range(0, len(common), COLUMNS):
        a, b = np.searchsorted(code, [start, start + COLUMNS])
        width = min(COLUMNS, len(common) - start)
        part = np.zeros((len(left) + len(right), width), np.float32)
        part[owner[a:b], code[a:b] - start] = 1
        out += part[: len(left)] @ part[len(left) :].T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, least)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _verify(similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Counts the partners of each text and links it to the first text of its class, within two blocks."""
        group = group.sort_values("text_id").drop_duplicates("text_id")
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        sets, copies = group["grams"].tolist(), group["copies"].to_numpy()
        first = (group["block"] == low).to_numpy()
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets, sets) if low == high else np.zeros((len(sets), len(sets)), np.float32)
        if low != high:
            a, b = np.flatnonzero(first), np.flatnonzero(~first)
            shared[np.ix_(a, b)] = shared_counts([sets[i] for i in a], [sets[i] for i in b])
            shared += shared.T
        np.fill_diagonal(shared, 0)
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        np.fill_diagonal(linked, False)
        linked &= shared > 0
        ids = group["text_id"].to_numpy()
        return pd.DataFrame({"text_id": ids, "partners": linked @ copies, "root": ids[_roots(linked)]})

    return compare


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per document its class of near duplicates and how many others it is a near duplicate of.

    Takes ``doc_id`` (an integer) and ``text``; other columns are ignored.  Two
    documents are linked if their sets of word 5-grams have a Jaccard similarity
    of ``similarity`` or more; a text of one to four words has one gram, of all
    its words.  A pair just at the threshold is found with chance ``recall``, a
    closer one with a higher chance, and equal texts always.

    Returns doc_id, class_id (the smallest doc_id among all documents that are
    linked directly or through others) and n_links (the documents linked
    directly, copies included).  Texts without words, null and empty ones
    included, are linked to nothing, each a class of its own.  Rows that repeat a
    doc_id count as one document.  A null doc_id is left out.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").dropDuplicates(["doc_id"])
    bands, rows = band_layout(similarity, recall)
    signed = materialize(signatures(documents, bands, rows))
    texts = signed.groupBy("t1", "t2").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = materialize(texts)

    banded = texts.select("text_id", F.posexplode("bands").alias("band", "hash"))
    shared = with_group(banded, ["band", "hash"], ["text_id"], {"b": F.min("text_id"), "n": F.count("*")}, "n > 1")
    links = shared.where("text_id <> b").select(F.col("text_id").alias("a"), "b").distinct()
    groups = connected_components(links)

    # Blocks of about BLOCK texts; every two blocks of a group meet in one task, so each pair is compared once.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        groups.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .join(texts.select(F.col("text_id").alias("id"), "copies"), "id")
    )
    sets = _gram_sets(
        placed.join(documents, placed["id"] == documents["doc_id"]).select(
            F.col("id").alias("text_id"), "component", "block", "blocks", "copies", "text"
        )
    )
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    verified = materialize(
        met.select("component", "low", "high", "block", "text_id", "copies", "grams")
        .groupBy("component", "low", "high")
        .applyInPandas(_verify(similarity), "text_id long, partners long, root long")
    )
    partners = verified.groupBy("text_id").agg(F.sum("partners").alias("partners"))
    classes = connected_components(verified.select(F.col("text_id").alias("a"), F.col("root").alias("b")))

    by_text = (
        texts.select("t1", "t2", "text_id", "copies")
        .join(partners, "text_id", "left")
        .join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
        .select(
            "t1",
            "t2",
            F.coalesce("component", "text_id").alias("class_id"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = signed.select("doc_id", "t1", "t2").join(by_text, ["t1", "t2"]).select("doc_id", "class_id", "n_links")
    return (
        documents.select("doc_id")
        .join(found, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
