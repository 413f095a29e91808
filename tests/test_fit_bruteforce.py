"""Converging fits agree with a plain NumPy implementation of the same rules on the real tables."""

import hashlib
import os

import duckdb
import numpy as np
import pytest

from clusterloom.plans import lloyd as lloyd_engine
from clusterloom.plans.lloyd import FitOptions, LloydEngine, Model, prepare_points

USABLE = """
SELECT DISTINCT dataset, point_id, features, recorded_at FROM read_parquet('{path}')
WHERE features IS NOT NULL
  AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
"""


def usable(folder, dataset):
    rows = duckdb.sql(USABLE.format(path=os.path.join(folder, "point_vectors.parquet"))).fetchall()
    return [(r[1], list(r[2])) for r in rows if r[0] == dataset]


def digest(seed, pid):
    return hashlib.md5(f"{seed}:{pid}".encode()).hexdigest()


def sampled(points, k, seed):
    order = sorted(points, key=lambda p: (digest(seed, p[0]), p[1]))
    return np.array([p[1] for p in order[:k]], dtype=float)


def nearest(x, c):
    return (((x[:, None, :] - c[None]) ** 2).sum(-1)).argmin(1)


def lloyd(x, c, threshold=0.0, cap=10_000, relabel=False):
    passes = 0
    while passes < cap:
        lab = nearest(x, c)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = x[lab == j].mean(0)
        if relabel:
            new = new[sorted(range(len(c)), key=lambda j: (new[j][0], j))]
        shift = np.sqrt(((new - c) ** 2).sum(1)).max()
        c, passes = new, passes + 1
        if shift <= threshold:
            return c, passes, True
    return c, passes, False


def test_late_passes_share_jobs_and_stay_the_same(spark, monkeypatch):
    """Slowly settling fits need far fewer jobs than passes, whether renumbered, bounded by id or narrower than the points."""
    x = np.random.default_rng(5).integers(0, 1000, (6000, 4)).astype(float)
    rows = [("made_up_d4", i, v.tolist()) for i, v in enumerate(x)]
    points = spark.createDataFrame(rows, "dataset string, point_id bigint, features array<double>")
    plain = Model("plain", "made_up_d4", x[:7], FitOptions())
    renumbered = Model("renumbered", "made_up_d4", x[7:14], FitOptions(relabel=True))
    part = Model("part", "made_up_d4", x[20:25, :3], FitOptions(max_iter=60), max_rows=5000, dims=3)
    jobs = []
    scan = LloydEngine._aggregate
    monkeypatch.setattr(LloydEngine, "_aggregate", lambda self, *args: jobs.append(1) or scan(self, *args))
    LloydEngine(spark, prepare_points(points)).fit([plain, renumbered, part])
    for model, data, options in ((plain, x, {}), (renumbered, x, {"relabel": True}), (part, x[:5000, :3], {"cap": 60})):
        centroids, passes, converged = lloyd(data, model.seeds.copy(), **options)
        assert (model.passes, model.converged) == (passes, converged)
        np.testing.assert_allclose(model.centroids, centroids, rtol=1e-9)
    assert len(jobs) < max(plain.passes, renumbered.passes) / 2


def test_many_models_need_no_job_per_pass(spark, monkeypatch):
    """Each task takes its models to their ends; only sources too large for a task are fitted pass by pass."""
    rng = np.random.default_rng(6)
    data = {name: rng.integers(0, 1000, (n, 4)).astype(float) for name, n in (("made_up_a_d4", 3000), ("made_up_b_d4", 500), ("made_up_c_d4", 9000))}
    rows = [(name, i, v.tolist()) for name, x in data.items() for i, v in enumerate(x)]
    points = spark.createDataFrame(rows, "dataset string, point_id bigint, features array<double>")
    a, b, c = data.values()
    cases = [
        (Model("plain", "made_up_a_d4", a[:7], FitOptions()), a, {}),
        (Model("renumbered", "made_up_a_d4", a[7:12], FitOptions(relabel=True)), a, {"relabel": True}),
        (Model("part", "made_up_b_d4", b[20:25, :3], FitOptions(max_iter=4), max_rows=300, dims=3), b[:300, :3], {"cap": 4}),
        (Model("large", "made_up_c_d4", c[:3], FitOptions(max_iter=2)), c, {"cap": 2}),
    ]
    empty = Model("empty", "made_up_b_d4", np.array([b[0], b[0] + 1e6]), FitOptions(on_empty="error"))
    absent = Model("absent", "made_up_d4", b[:2], FitOptions())
    jobs = []
    scan = LloydEngine._aggregate
    monkeypatch.setattr(LloydEngine, "_aggregate", lambda self, models, *args: jobs.append([m.key for m in models]) or scan(self, models, *args))
    monkeypatch.setattr(lloyd_engine, "FEW_NUMBERS", 0)
    monkeypatch.setattr(lloyd_engine, "TASK_BYTES", 3000 * 7 * 8)
    engine = LloydEngine(spark, prepare_points(points))
    engine.fit([*(m for m, _, _ in cases), empty, absent])
    assert jobs == [["large", "absent"], ["large"]]
    engine.label_counts([m for m, _, _ in cases])
    for model, x, options in cases:
        centroids, passes, converged = lloyd(x, model.seeds.copy(), **options)
        assert (model.passes, model.converged) == (passes, converged), model.key
        np.testing.assert_allclose(model.centroids, centroids, rtol=1e-9)
        assert model.sizes.tolist() == np.bincount(nearest(x, centroids), minlength=model.k).tolist()
    assert (empty.failed, empty.passes) == ("empty_cluster", 0)
