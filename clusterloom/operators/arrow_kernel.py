"""The assignment step as an Arrow-batched NumPy kernel, run by ``DataFrame.mapInArrow``.

Before the first pass the points are packed: a row of the packed table is a
block of up to one Arrow batch of points of one source and width, held as one
matrix.  A source is dealt over as many tasks as it fills, so neither a large
source nor one that most models cluster makes a slow task, and many small
sources make no small blocks.

In a pass, every block meets the models of its source.  Two matrix products
per model label the points and add up each cluster's coordinates, its count
and the membership fingerprint (two sums of row hash bits).  Distances come
from the expanded square; where rounding could decide between two centroids,
the direct squared distance does, ties going to the lowest cluster id.  A task
emits one row per (model, cluster) at its end, and Spark merges those with a
keyed aggregate.

A pass may also *watch* a share of a model's points: those that most nearly
belong to another cluster are left out of the sums and returned as they are,
with the *reach*, the least margin (distance to the second-nearest centroid less
that to the nearest) of all others.  Until two centroids together have moved
that far, only watched points can change their cluster.

The same work in Column expressions is :func:`clusterloom.operators.assign.with_nearest`
followed by a ``groupBy``; the two agree to the last bit on the labels and to
rounding on the sums.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_SCHEMA = "_source string, width int, ids binary, points binary"
PARTIAL_SCHEMA = "_model int, cluster_id int, n bigint, sums array<double>, x bigint, s bigint"
#: The two parts of a row hash whose sums tell a cluster's members; small enough that doubles add them exactly.
HASH_BITS = 26
CHUNK_NUMBERS = 1 << 22
#: Distances held at a time, so that they stay in a core's cache.
CACHED_NUMBERS = 1 << 16
#: Points of a source worth a task of their own, as starting one takes longer than labelling fewer, and points that one task should hold at most.
TASK_POINTS, MOST_TASK_POINTS = 5_000, 1_000_000
#: In place of a cluster id: the row is a watched point, or holds the reach of a task's other points.
WATCHED, REACH = -1, -2


def _nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Index of the nearest row of ``c`` for every row of ``x`` (first index on ties)."""
    out = np.empty(len(x), dtype=np.int64)
    step = max(1, CHUNK_NUMBERS // max(1, c.shape[0] * c.shape[1]))
    for start in range(0, len(x), step):
        block = x[start:start + step]
        diff = block[:, None, :] - c[None, :, :]
        out[start:start + step] = np.argmin((diff * diff).sum(axis=2), axis=1)
    return out


def _pack(batches):
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sources = batch.column("_source").dictionary_encode()
        codes = sources.indices.to_numpy(zero_copy_only=False)
        ids = batch.column("point_id").to_numpy(zero_copy_only=False).astype(np.int64)
        hashes = batch.column("_rh").to_numpy(zero_copy_only=False).astype(np.int64)
        feats = batch.column("features")
        widths = np.diff(feats.offsets.to_numpy())
        ends = np.concatenate([[0], np.cumsum(widths)])
        values = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(widths) != 0)) + 1
        out = []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            w = int(widths[a])
            block = np.empty((w + 3, b - a))
            block[:w] = values[ends[a]:ends[b]].reshape(b - a, w).T
            block[w] = 1.0
            for i in range(2):
                block[w + 1 + i] = (hashes[a:b] >> (HASH_BITS * i)) & ((1 << HASH_BITS) - 1)
            out.append((sources.dictionary[int(codes[a])].as_py(), w, ids[a:b].tobytes(), block.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
            names=["_source", "width", "ids", "points"],
        )


def pack_points(prepared: DataFrame) -> DataFrame:
    """The points as blocks (see above), each source spread evenly over its tasks and ordered by id in each."""
    sizes = prepared.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    total = prepared.count()
    cores = prepared.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, -(-total // TASK_POINTS)), -(-total // MOST_TASK_POINTS))
    shares = F.least(F.lit(tasks), F.ceil(F.col("_size") / TASK_POINTS))
    task = F.pmod(F.xxhash64("_source"), F.lit(tasks)) + F.pmod(F.col("_rh"), shares)
    dealt = prepared.join(F.broadcast(sizes), "_source").select(
        "_source", "point_id", "features", "_rh", F.pmod(task, F.lit(tasks)).cast("int").alias("_task")
    )
    ordered = dealt.repartitionById(tasks, "_task").drop("_task").sortWithinPartitions("_source", F.size("features"), "point_id")
    return ordered.mapInArrow(_pack, PACKED_SCHEMA)


def square_norms(block: np.ndarray, d: int) -> np.ndarray:
    """The squared length of every point's first ``d`` coordinates."""
    return np.einsum("ij,ij->j", block[:d], block[:d])


def add_up(block: np.ndarray, norms: np.ndarray, cents: np.ndarray, share: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Per cluster the sums of the rows of ``block`` (coordinates, ones, hash parts) over its points.

    ``norms`` are those of :func:`square_norms`.  The ``share`` of points with
    the least margins is left out and returned beside the sums, followed by the
    reach of the points that were counted.
    """
    w, (k, d) = block.shape[0] - 3, cents.shape
    scaled = np.zeros((k, w + 1))
    scaled[:, :d] = -2.0 * cents
    scaled[:, w] = (cents * cents).sum(axis=1)
    out, watched, reach = np.zeros((k, w + 3)), [block[:, :0]], np.inf
    step = max(256, CACHED_NUMBERS // k)
    slack = 16 * (w + 2) * np.finfo(np.float64).eps
    for start in range(0, block.shape[1], step):
        part = block[:, start:start + step]
        distance, square = scaled @ part[: w + 1], norms[start:start + step]
        least = distance.min(axis=0)
        error = slack * (square + np.abs(least))
        member = (distance <= least + error).astype(np.float64)
        few = math.ceil(share * part.shape[1])
        if few == part.shape[1]:
            watched.append(part)
            continue
        if few:
            second = np.where(member > 0, np.inf, distance).min(axis=0)
            margin = np.sqrt(np.maximum(second + square - error, 0.0)) - np.sqrt(np.maximum(least + square + error, 0.0))
            margin[member.sum(axis=0) != 1] = 0.0
            order = np.argpartition(margin, few)
            reach = min(reach, margin[order[few]])
            watched.append(part[:, order[:few]])
            part, member = part[:, order[few:]], member[:, order[few:]]
        sums = member @ part.T
        if sums[:, w].sum() != part.shape[1]:
            close = np.flatnonzero(member.sum(axis=0) != 1)
            member[:, close] = 0.0
            member[_nearest(part[:d, close].T, cents), close] = 1.0
            sums = member @ part.T
        out += sums
    return out, np.concatenate(watched, axis=1), reach


def make_kernel(models):
    """A ``mapInArrow`` function over packed points for ``models``: tuples ``(index, source, max_rows, share to watch, centroids)``.

    ``models`` may be a Spark broadcast variable holding that list, so that the
    centroids are shipped once per executor rather than with every task.
    """

    def kernel(batches):
        listed = models.value if hasattr(models, "value") else models
        by_source: dict = {}
        for i, src, mr, share, c in listed:
            by_source.setdefault(src, []).append((i, mr, share, np.asarray(c, dtype=np.float64)))
        found: dict[int, np.ndarray] = {}
        watched: dict[int, list[np.ndarray]] = {}
        reaches: dict[int, float] = {}
        for batch in batches:
            for source, w, ids, points in zip(*(batch.column(c) for c in ("_source", "width", "ids", "points"))):
                group = by_source.get(source.as_py())
                if not group:
                    continue
                w, ids = w.as_py(), np.frombuffer(ids.as_buffer(), np.int64)
                block = np.frombuffer(points.as_buffer(), np.float64).reshape(w + 3, len(ids))
                norms: dict[int, np.ndarray] = {}
                for index, max_rows, share, cents in group:
                    d = cents.shape[1]
                    n = len(ids) if max_rows is None else int(np.searchsorted(ids, max_rows))
                    if n == 0 or w < d:
                        continue
                    if d not in norms:
                        norms[d] = square_norms(block, d)
                    sums, near, reach = add_up(block[:, :n], norms[d][:n], cents, share)
                    if w > d:
                        sums, near = np.delete(sums, np.s_[d:w], axis=1), np.delete(near, np.s_[d:w], axis=0)
                    found[index] = found[index] + sums if index in found else sums
                    if share:
                        watched.setdefault(index, []).append(near.T)
                        reaches[index] = min(reach, reaches.get(index, np.inf))
        if not found:
            return
        filled = {i: np.flatnonzero(sums[:, -3]) for i, sums in found.items()}
        parts = [(i, clusters, found[i][clusters]) for i, clusters in filled.items()]
        parts += [(i, np.full(len(points), WATCHED), points) for i, blocks in watched.items() for points in blocks]
        parts += [(i, np.array([REACH]), np.full((1, found[i].shape[1]), [reach] + [0.0] * (found[i].shape[1] - 1))) for i, reach in reaches.items()]
        models_of, clusters, rows = zip(*parts)
        widths = np.concatenate([np.full(len(r), r.shape[1] - 3) for r in rows])
        counts, low, high = (np.concatenate([r[:, c] for r in rows]).astype(np.int64) for c in (-3, -2, -1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(models_of, [len(r) for r in rows]), pa.int32()),
                pa.array(np.concatenate(clusters), pa.int32()),
                pa.array(counts),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(widths)]), pa.int32()), np.concatenate([r[:, :-3].ravel() for r in rows])
                ),
                pa.array(high),
                pa.array(low),
            ],
            names=["_model", "cluster_id", "n", "sums", "x", "s"],
        )

    return kernel
