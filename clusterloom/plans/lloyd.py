"""The fit engine: Lloyd's algorithm for many models at once.

Every model clusters the points of one source (a dataset), optionally limited
to ids below a bound and to leading coordinates.  One Spark job per pass
serves all unfinished models:

1. the models' current centroids, a table of ``sum(k * d)`` numbers, are
   broadcast and equi-joined to the points on the source column;
2. every point takes its nearest centroid (squared distance, ties to the
   lowest id) inside the JVM;
3. per (model, cluster) the coordinates are summed and counted.  The sums are
   combined map-side, so each task ships at most ``sum(k)`` rows to the
   shuffle no matter how many points it holds, and a dataset with most of the
   rows is spread over all tasks;
4. the ``sum(k)`` result rows (a small model's from each task, without the shuffle) come to the driver, which applies the
   empty-cluster policy, optional renumbering and the stopping rule.

The points are cut from their lineage once (a reliable checkpoint in the
shared work folder) and cached, so every pass starts from the same small plan
and a lost executor only re-reads checkpoint files.

**Exact fixed points.**  Floating-point sums depend on the order in which
Spark merges partial results, so the same cluster can produce means that
differ in the last bit from one pass to the next, and a threshold of 0 would
never be met.  Each cluster therefore also carries a fingerprint of its
members (count and two sums of row hash bits).  When a cluster's members
are exactly those whose mean its centroid already is, the centroid is kept
as it is and its shift is exactly 0.

**Several passes from one job.**  Late passes move the centroids little, and only
points near a border between clusters can change sides.  Once the shifts are that
small, a job returns a bounded number of such points beside the sums of all
others, and the driver makes the next passes from these alone, for as long as no
other point could have changed its cluster.  The passes are the same as if each
had been a job.

**Many models.**  Jobs for thousands of models would go on until the slowest model
ends.  Where a source's points fit well into a task, its models are therefore dealt
over as many tasks as their work fills, and each task takes its models through all
their passes.  Larger sources are always spread over tasks, one job a pass.
Models of the same points share their cells (:mod:`clusterloom.operators.cells`), which decide most points together.
"""

from __future__ import annotations

import math
import weakref
from dataclasses import dataclass, field
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.functions.vectors import element_sums
from clusterloom.operators.arrow_kernel import HASH_BITS, PARTIAL_SCHEMA, REACH, WATCHED, add_up, make_kernel, pack_points, square_norms
from clusterloom.operators.assign import MAX_BROADCAST_BYTES, attach, centroid_table, with_nearest
from clusterloom.operators.cells import CELL_MODELS, CELLED_POINTS, Cells
from clusterloom.session import materialize

SAFETY_PASSES = 10_000
#: Models of no more numbers than this in all need no shuffle: the driver adds up what the tasks found.
FEW_NUMBERS = 10_000
#: Border points that a job may return, over all its models, and the largest share of a model's points.
BORDER_POINTS, BORDER_SHARE = 150_000, 0.2
#: Bytes of packed points that a task may hold to take models through all their passes, and such tasks per core.
TASK_BYTES, TASKS_PER_CORE = 100 << 20, 4
#: A model gives up on cells if they leave more than this share of its points to be looked at singly, after its first passes.
FEW_SINGLY, FIRST_PASSES = 0.25, 2
#: What a pass costs beside its distances, as a number of distances.
PASS_WORK = 10_000
FITTED_SCHEMA = "model int, passes int, converged boolean, failed string, shift double, centroids binary, sizes binary"
_HASH_PART = (1 << HASH_BITS) - 1


@dataclass
class FitOptions:
    """How a model iterates.

    ``max_iter`` caps the passes (``None``: until converged, with a safety cap
    of 10,000 passes reported as unconverged; ``<= 0``: the seeds are the
    result).  ``on_empty`` decides what happens to a cluster left without
    points: ``keep`` (stays), ``origin`` (becomes the zero vector) or
    ``error`` (the model fails).  ``relabel`` renumbers the centroids by
    ascending first coordinate after every pass, ties by previous number.
    """

    threshold: float = 0.0
    max_iter: int | None = None
    relabel: bool = False
    on_empty: str = "keep"


@dataclass
class Model:
    """One fit: its seeds and options in, its centroids and pass count out."""

    key: object
    source: str
    seeds: np.ndarray
    options: FitOptions = field(default_factory=FitOptions)
    max_rows: int | None = None
    dims: int | None = None
    record_history: bool = False
    centroids: np.ndarray | None = None
    passes: int = 0
    converged: bool | None = None
    failed: str | None = None
    last_shift: float | None = None
    history: list = field(default_factory=list)
    sizes: np.ndarray | None = None
    _fingerprints: np.ndarray | None = None
    _done: bool = False
    _reach: float = math.inf

    @property
    def k(self) -> int:
        return self.seeds.shape[0]

    @property
    def d(self) -> int:
        return self.seeds.shape[1]


def prepare_points(points: DataFrame, source_col: str = "dataset", identity: Sequence[str] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Selects what the engine needs (plus ``keep``), adds the row hash, checkpoints and caches the result."""
    identity = list(identity or points.columns)
    slim = points.select(
        F.col(source_col).alias("_source"),
        F.col("point_id"),
        F.col("features"),
        F.xxhash64(*[F.col(c) for c in identity]).alias("_rh"),
        *[F.col(c) for c in keep],
    )
    return materialize(slim).persist(StorageLevel.MEMORY_AND_DISK)


class LloydEngine:
    """Runs many k-means models over one prepared point table (see :func:`prepare_points`).

    ``kernel`` picks how a pass labels and sums the points: ``"arrow"`` (the
    default) runs the NumPy kernel of :mod:`clusterloom.operators.arrow_kernel`
    on Arrow batches; ``"sql"`` uses Column expressions only.  Both emit the
    same per-cluster partial state, merged by the same keyed aggregate.
    """

    def __init__(self, spark: SparkSession, prepared: DataFrame, kernel: str = "arrow"):
        if kernel not in ("arrow", "sql"):
            raise ValueError(f"unknown kernel {kernel!r}")
        self.spark = spark
        self.points = prepared
        self.kernel = kernel
        self._packed: DataFrame | None = None

    def _blocks(self) -> DataFrame:
        """The packed points, cached for as long as the engine is in use."""
        if self._packed is None:
            self._packed = pack_points(self.points).persist(StorageLevel.MEMORY_AND_DISK)
            weakref.finalize(self, self._packed.unpersist).atexit = False
        return self._packed

    # -- one pass -----------------------------------------------------------------
    def _batches(self, models: list[Model]) -> list[list[Model]]:
        batches, current, size = [], [], 0
        for m in models:
            b = 8 * m.k * m.d + 64 * m.k
            if current and size + b > MAX_BROADCAST_BYTES // 2:
                batches.append(current)
                current, size = [], 0
            current.append(m)
            size += b
        if current:
            batches.append(current)
        return batches

    def _partials(self, models: list[Model], shares: Sequence[float] | None = None) -> DataFrame:
        """What each task found in a pass: at most one row per model and cluster, and the border points of ``shares``."""
        shares = shares or [0.0] * len(models)
        self._release()
        self._shared = self.spark.sparkContext.broadcast(
            [(i, m.source, m.max_rows, share, m.centroids) for i, (m, share) in enumerate(zip(models, shares))]
        )
        return self._blocks().mapInArrow(make_kernel(self._shared), PARTIAL_SCHEMA)

    def pass_frame(self, models: list[Model]) -> DataFrame:
        """The DataFrame of one pass: per (model index, cluster) the count, sums and fingerprint."""
        width = max(m.d for m in models)
        if self.kernel == "arrow":
            return self._partials(models).groupBy("_model", "cluster_id").agg(
                F.sum("n").alias("n"),
                F.array(*[F.sum(F.get(F.col("sums"), i)) for i in range(width)]).alias("sums"),
                F.sum("x").alias("x"),
                F.sum("s").alias("s"),
            )
        table = centroid_table(
            self.spark,
            [(m.source, i, m.max_rows, m.dims, m.centroids) for i, m in enumerate(models)],
        )
        labelled = with_nearest(attach(self.points, table, source_col="_source"))
        return labelled.groupBy("_model", "cluster_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*element_sums("f", width)).alias("sums"),
            F.sum(F.shiftright("_rh", HASH_BITS).bitwiseAND(_HASH_PART)).alias("x"),
            F.sum(F.col("_rh").bitwiseAND(_HASH_PART)).alias("s"),
        )

    def _aggregate(self, models: list[Model], shares: Sequence[float] | None = None) -> list[tuple[np.ndarray, ...]]:
        """Per model, the filled clusters of one assignment pass: their ids, fingerprints (count first) and sums.

        With ``shares``, the border points (coordinates and fingerprint) and the reach of the others follow.
        """
        try:
            found = (self._partials(models, shares) if self._few(models) else self.pass_frame(models)).toArrow().combine_chunks()
        finally:
            self._release()
        model, cluster, *prints = (found.column(c).to_numpy() for c in ("_model", "cluster_id", "n", "x", "s"))
        lists = found.column("sums").combine_chunks() if len(model) else pa.array([], pa.list_(pa.float64()))
        widths = np.diff(lists.offsets.to_numpy())
        sums = np.zeros((len(model), max(m.d for m in models)))
        sums[np.arange(sums.shape[1]) < widths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        prints = np.stack(prints, axis=1)
        order = np.lexsort((cluster, model))
        model, cluster, prints, sums = (x[order] for x in (model, cluster, prints, sums))
        near, bounds, own = cluster == WATCHED, cluster == REACH, cluster >= 0
        cuts = np.arange(len(models) + 1)
        border = [np.searchsorted(model[rows], cuts) for rows in (near, bounds)]
        points, points_prints, reaches = sums[near], prints[near], sums[bounds, 0]
        model, cluster, prints, sums = (x[own] for x in (model, cluster, prints, sums))
        firsts = np.flatnonzero(np.diff(model, prepend=-1) | np.diff(cluster, prepend=-1))
        sums, prints = (np.add.reduceat(x, firsts) if len(firsts) else x for x in (sums, prints))
        model, cluster = model[firsts], cluster[firsts]
        ends = np.searchsorted(model, cuts)
        out = []
        for i, m in enumerate(models):
            a, b = ends[i:i + 2]
            (p, q), (r, t) = (c[i:i + 2] for c in border)
            near_rows = np.concatenate([points[p:q, :m.d], points_prints[p:q]], axis=1)
            out.append((cluster[a:b], prints[a:b], sums[a:b], near_rows, reaches[r:t].min(initial=np.inf)))
        return out

    def _few(self, models: list[Model]) -> bool:
        return self.kernel == "arrow" and sum(m.k * (m.d + 3) for m in models) <= FEW_NUMBERS

    @staticmethod
    def _share(m: Model, most: float) -> float:
        """The share of a model's points, ``most`` points at most, to watch as border points: none while its centroids move too far."""
        points = int(np.maximum(m._fingerprints[:, 0], 0).sum())
        share = min(BORDER_SHARE, most / points) if points else 0.0
        return share if points and 2 * m.last_shift < m._reach * share else 0.0

    @staticmethod
    def _advance_within(m: Model, share: float, clusters: np.ndarray, prints: np.ndarray, sums: np.ndarray,
                        near: np.ndarray, reach: float) -> None:
        """Makes the pass that a job has prepared, and those after it that only its border points can decide."""
        if not share:
            LloydEngine._advance(m, clusters, prints, sums)
            return
        m._reach = reach / share
        start, block = m.centroids, np.ascontiguousarray(near.T)
        norms = square_norms(block, m.d)
        settled = np.zeros((m.k, m.d + 3))
        settled[clusters] = np.concatenate([sums[:, :m.d], prints], axis=1)
        while True:
            total = settled + add_up(block, norms, m.centroids)[0]
            filled = np.flatnonzero(total[:, m.d])
            order = LloydEngine._advance(m, filled, total[filled, m.d:].astype(np.int64), total[filled, :m.d])
            if m._done:
                return
            start, settled = start[order], settled[order]
            moved = np.sort(np.sqrt(((m.centroids - start) ** 2).sum(axis=1)))
            if moved[-2:].sum() * (1 + 1e-9) >= reach:
                return

    def _release(self) -> None:
        shared = getattr(self, "_shared", None)
        if shared is not None:
            shared.unpersist()
            self._shared = None

    @staticmethod
    def _advance(m: Model, clusters: np.ndarray, prints: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Moves the centroids to the means that a pass found; returns the previous number of each."""
        k, d = m.k, m.d
        order = np.arange(k)
        old = m.centroids
        new = old.copy()
        fps = m._fingerprints.copy()
        changed = (fps[clusters] != prints).any(axis=1)
        new[clusters[changed]] = sums[changed, :d] / prints[changed, :1]
        fps[clusters] = prints
        if len(clusters) < k:
            if m.options.on_empty == "error":
                m.failed = "empty_cluster"
                m._done = True
                return order
            if m.options.on_empty == "origin":
                empty = np.setdiff1d(np.arange(k), clusters)
                new[empty] = 0.0
                fps[empty] = -1
        if m.options.relabel:
            order = np.argsort(new[:, 0], kind="stable")
            new, fps = new[order], fps[order]
        shift = np.sqrt(((new - old) ** 2).sum(axis=1))
        m.passes += 1
        m.centroids = new
        m._fingerprints = fps
        m.last_shift = float(shift.max()) if k else 0.0
        if m.record_history:
            m.history.append((m.passes, new.copy()))
        cap = m.options.max_iter if m.options.max_iter is not None else SAFETY_PASSES
        if m.last_shift <= m.options.threshold:
            m.converged = True
            m._done = True
        elif m.passes >= cap:
            m.converged = False
            m._done = True
        return order

    # -- many models --------------------------------------------------------------
    def _fit_in_tasks(self, models: list[Model]) -> None:
        """Takes the models of every source that fits into a task to their ends; leaves the others as they are."""
        held = self._blocks().groupBy("_source").agg(
            F.sum(F.length("ids") / 8).cast("bigint").alias("points"), F.sum(F.length("points")).alias("bytes"),
            F.min("width").alias("width"), F.max("width").alias("widest"),
        )
        found = {r["_source"]: r for r in held.collect() if r["bytes"] <= TASK_BYTES and r["width"] == r["widest"]}
        work: dict[str, list[tuple[int, int]]] = {}
        for i, m in enumerate(models):
            if m.source in found and m.d <= found[m.source]["width"]:
                n = found[m.source]["points"]
                work.setdefault(m.source, []).append(((n if m.max_rows is None else max(0, min(n, m.max_rows))) * m.k + PASS_WORK, i))
        if not work:
            return
        share = sum(w for own in work.values() for w, _ in own) / (TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism)
        tasks = []
        for source, own in work.items():
            own.sort(reverse=True)
            parts = min(len(own), math.ceil(sum(w for w, _ in own) / share))
            tasks += [(sum(w for w, _ in own[part::parts]), source, [i for _, i in own[part::parts]]) for part in range(parts)]
        tasks.sort(reverse=True)
        dealt = self.spark.createDataFrame([(source, task) for task, (_, source, _) in enumerate(tasks)], "_source string, _task int")
        blocks = self._blocks().join(F.broadcast(dealt), "_source").repartitionById(len(tasks), "_task")
        shared = self.spark.sparkContext.broadcast([[(i, models[i]) for i in own] for _, _, own in tasks])
        try:
            fitted = blocks.select("_task", "width", "ids", "points").mapInArrow(_fit_all(shared), FITTED_SCHEMA).toArrow()
        finally:
            shared.unpersist()
        for r in fitted.to_pylist():
            m = models[r["model"]]
            m.passes, m.converged, m.failed, m.last_shift, m._done = r["passes"], r["converged"], r["failed"], r["shift"], True
            m.centroids = np.frombuffer(r["centroids"]).reshape(m.k, m.d).copy()
            m.sizes = None if m.failed else np.frombuffer(r["sizes"], np.int64).copy()

    # -- the loop -----------------------------------------------------------------
    def fit(self, models: list[Model], on_pass: Callable[[list[Model]], None] | None = None) -> list[Model]:
        """Runs all models to their ends.  ``on_pass`` gets the models that a pass moved, as soon as it ends."""
        for m in models:
            m.centroids = np.array(m.seeds, dtype=np.float64, copy=True)
            m._fingerprints = np.full((m.k, 3), -1, dtype=np.int64)
            m.passes, m.failed, m.last_shift, m.history, m._reach, m.sizes = 0, None, None, [], math.inf, None
            if m.record_history:
                m.history.append((0, m.centroids.copy()))
            if m.options.max_iter is not None and m.options.max_iter <= 0:
                m.converged, m._done = False, True
            else:
                m.converged, m._done = None, False
        several = [m for m in models if not m._done and not m.record_history]
        if on_pass is None and self.kernel == "arrow" and not self._few(several):
            for batch in self._batches(several):
                self._fit_in_tasks(batch)
        while True:
            active = [m for m in models if not m._done]
            if not active:
                return models
            for batch in self._batches(active):
                few = on_pass is None and self._few(batch)
                shares = [self._share(m, BORDER_POINTS / len(batch)) if few else 0.0 for m in batch]
                for m, share, found in zip(batch, shares, self._aggregate(batch, shares)):
                    self._advance_within(m, share, *found)
            if on_pass is not None:
                on_pass([m for m in active if m.failed is None])

    def label_counts(self, models: list[Model]) -> list[Model]:
        """Sets ``sizes``: points per cluster under each model's current centroids, where the fit has not set them."""
        usable = [m for m in models if m.failed is None and m.sizes is None]
        for m in usable:
            m.sizes = np.zeros(m.k, dtype=np.int64)
        for batch in self._batches(usable):
            for m, (clusters, prints, *_) in zip(batch, self._aggregate(batch)):
                m.sizes[clusters] = prints[:, 0]
        return models

    def labels(self, models: list[Model]) -> DataFrame:
        """Every point of every model labelled under the model's current centroids.

        Columns: ``_model`` (index into ``models``), ``point_id``, ``f`` (the
        features the model sees), ``cluster_id``, ``distance``.
        """
        places = {id(m): i for i, m in enumerate(models)}

        def label(batch: list[Model]) -> DataFrame:
            table = centroid_table(self.spark, [(m.source, places[id(m)], m.max_rows, m.dims, m.centroids) for m in batch])
            return with_nearest(attach(self.points, table, source_col="_source"))

        batches = self._batches([m for m in models if m.failed is None]) or [[]]
        return reduce(DataFrame.unionByName, map(label, batches)).select("_model", "point_id", "f", "cluster_id", "distance")

    def close(self) -> None:
        self.points.unpersist()


def _fit_here(m: Model, block: np.ndarray, norms: np.ndarray, cells: Cells | None) -> np.ndarray:
    """Takes a model through all its passes over the points of ``block``; returns the sizes of its final clusters.

    Passes go by ``cells`` for as long as these decide most points, and else by border points.
    """
    grouped = cells is not None
    while not m._done:
        share, near, reach = 0.0, block[:, :0], math.inf
        if grouped:
            sums = cells.add_up(m.centroids)
            grouped = m.passes < FIRST_PASSES or cells.singly <= FEW_SINGLY
        else:
            share = LloydEngine._share(m, math.inf)
            sums, near, reach = add_up(block, norms, m.centroids, share)
        filled = np.flatnonzero(sums[:, m.d])
        LloydEngine._advance_within(m, share, filled, sums[filled, m.d:].astype(np.int64), sums[filled, :m.d], near.T, reach)
    return (cells.add_up(m.centroids) if grouped else add_up(block, norms, m.centroids)[0])[:, m.d].astype(np.int64)


def _fit_all(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that gets the packed points of one source and fits its task's models in ``shared``."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, blocks = None, [], []
        for batch in batches:
            for task, width, own, points in zip(*(batch.column(c) for c in ("_task", "width", "ids", "points"))):
                ids.append(np.frombuffer(own.as_buffer(), np.int64))
                blocks.append(np.frombuffer(points.as_buffer(), np.float64).reshape(width.as_py() + 3, -1))
        if task is None:
            return
        ids, block = np.concatenate(ids), np.concatenate(blocks, axis=1)
        order = np.lexsort((block[-1], block[-2], ids))
        ids, block = ids[order], block[:, order]
        alike: dict[tuple[int, int], list[tuple[int, Model]]] = {}
        for index, m in shared.value[task.as_py()]:
            n = len(ids) if m.max_rows is None else int(np.searchsorted(ids, m.max_rows))
            alike.setdefault((n, m.d), []).append((index, m))
        ended = []
        for (n, d), own in alike.items():
            seen = np.concatenate([block[:d, :n], block[-3:, :n]])
            norms = square_norms(seen, d)
            cells = Cells(seen) if len(own) >= CELL_MODELS and n >= CELLED_POINTS else None
            for index, m in own:
                sizes = _fit_here(m, seen, norms, cells)
                ended.append((index, m.passes, m.converged, m.failed, m.last_shift, m.centroids.tobytes(), sizes.tobytes()))
        kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.float64(), pa.binary(), pa.binary())
        names = ["model", "passes", "converged", "failed", "shift", "centroids", "sizes"]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*ended), kinds)], names=names)

    return fit


def fit_models(spark: SparkSession, prepared: DataFrame, models: list[Model], sizes: bool = False) -> list[Model]:
    engine = LloydEngine(spark, prepared)
    engine.fit(models)
    if sizes:
        engine.label_counts(models)
    return models


def finite_or_none(x: float | None) -> float | None:
    return None if x is None or math.isnan(x) else x
