"""Small fits with answers worked out by hand: ties, thresholds, caps, empty clusters, final labels."""

import numpy as np
import pytest

from clusterloom.plans.lloyd import FitOptions, LloydEngine, Model, prepare_points

THREE_GROUPS = [
    (0, [1.0, 2.0]), (1, [3.0, 4.0]), (2, [5.0, 6.0]), (3, [8.0, 9.0]), (4, [5.0, 7.0]),
    (5, [199.0, 200.0]), (6, [202.0, 201.0]), (7, [205.0, 220.0]), (8, [212.0, 221.0]), (9, [209.0, 208.0]),
    (10, [200.0, 200.0]), (11, [2824.0, 2612.0]),
]
THREE_SEEDS = [[205.0, 220.0], [5.0, 6.0], [2824.0, 2612.0]]


KERNEL = {"name": "arrow"}


@pytest.fixture(params=["arrow", "sql"], autouse=True)
def kernel(request):
    KERNEL["name"] = request.param
    yield request.param
    KERNEL["name"] = "arrow"


def engine_for(spark, rows, dataset="d"):
    df = spark.createDataFrame([(dataset, pid, f) for pid, f in rows], "dataset string, point_id bigint, features array<double>")
    return LloydEngine(spark, prepare_points(df), kernel=KERNEL["name"])


def fit(spark, rows, seeds, **options):
    engine = engine_for(spark, rows)
    model = Model("m", "d", np.array(seeds, dtype=float), FitOptions(**options))
    engine.fit([model])
    return engine, model


def points_1d(values):
    return [(i, [float(v)]) for i, v in enumerate(values)]


def labels(engine, model):
    return [r["cluster_id"] for r in engine.labels([model]).orderBy("point_id").collect()]


def test_three_groups_converge_on_pass_two(spark):
    _, m = fit(spark, THREE_GROUPS, THREE_SEEDS, threshold=0.0)
    assert m.passes == 2 and m.converged
    np.testing.assert_allclose(m.centroids, [[204.5, 208.333333], [4.4, 5.6], [2824.0, 2612.0]], atol=1e-6)


def test_three_groups_first_pass_shift(spark):
    _, m = fit(spark, THREE_GROUPS, THREE_SEEDS, threshold=0.0, max_iter=1)
    assert m.passes == 1 and m.converged is False
    assert m.last_shift == pytest.approx(11.677376, abs=1e-6)


def test_relabel_swaps_the_first_two_clusters(spark):
    _, m = fit(spark, THREE_GROUPS, THREE_SEEDS, threshold=0.0, relabel=True)
    assert m.passes == 2 and m.converged
    np.testing.assert_allclose(m.centroids[0], [4.4, 5.6], atol=1e-9)
    np.testing.assert_allclose(m.centroids[1], [204.5, 208.333333], atol=1e-6)


def test_cap_zero_returns_the_seeds(spark):
    _, m = fit(spark, THREE_GROUPS, THREE_SEEDS, max_iter=0)
    assert m.passes == 0 and m.converged is False
    np.testing.assert_array_equal(m.centroids, THREE_SEEDS)


def test_shift_equal_to_threshold_converges(spark):
    _, m = fit(spark, points_1d([0, 2]), [[0.0]], threshold=1.0)
    assert m.passes == 1 and m.converged and m.centroids[0][0] == 1.0
    _, m = fit(spark, points_1d([0, 2]), [[0.0]], threshold=0.5)
    assert m.passes == 2 and m.converged


def test_empty_cluster_keep(spark):
    engine, m = fit(spark, points_1d([1, 2, 10, 11]), [[1.0], [1.0], [10.0]], on_empty="keep")
    assert m.passes == 3 and m.converged
    np.testing.assert_allclose(m.centroids.ravel(), [2.0, 1.0, 10.5])
    assert labels(engine, m) == [1, 0, 2, 2]


def test_empty_cluster_origin(spark):
    engine, m = fit(spark, points_1d([1, 2, 10, 11]), [[1.0], [1.0], [10.0]], on_empty="origin")
    assert m.passes == 2 and m.converged
    np.testing.assert_allclose(m.centroids.ravel(), [1.5, 0.0, 10.5])
    assert labels(engine, m) == [0, 0, 2, 2]


def test_empty_cluster_error_fails_on_first_pass(spark):
    _, m = fit(spark, points_1d([1, 2, 10, 11]), [[1.0], [1.0], [10.0]], on_empty="error")
    assert m.failed == "empty_cluster" and m.passes == 0


def test_final_labels_use_final_centroids(spark):
    engine, m = fit(spark, points_1d([0, 2, 3, 10]), [[0.0], [3.0]], threshold=100.0)
    assert m.passes == 1
    np.testing.assert_allclose(m.centroids.ravel(), [0.0, 5.0])
    assert labels(engine, m) == [0, 0, 1, 1]


def test_settled_fit_stops_at_exact_zero_on_shuffled_fractional_data(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=3) * 1000.123]) for i in range(2000)]
    df = spark.createDataFrame([("d", pid, f) for pid, f in rows], "dataset string, point_id bigint, features array<double>")
    prepared = prepare_points(df.repartition(16))
    model = Model("m", "d", np.array([r[1] for r in rows[:5]]), FitOptions(threshold=0.0))
    LloydEngine(spark, prepared, kernel=KERNEL["name"]).fit([model])
    assert model.converged and model.last_shift == 0.0 and model.passes < 200


def test_many_models_match_separate_fits(spark):
    rows = points_1d([1, 2, 3, 10, 11, 12, 30])
    engine = engine_for(spark, rows)
    a = Model("a", "d", np.array([[1.0], [30.0]]), FitOptions())
    b = Model("b", "d", np.array([[2.0], [11.0], [12.0]]), FitOptions(), max_rows=6)
    engine.fit([a, b])
    _, a_alone = fit(spark, rows, [[1.0], [30.0]])
    assert a.passes == a_alone.passes
    np.testing.assert_allclose(a.centroids, a_alone.centroids)
    np.testing.assert_allclose(b.centroids.ravel(), [2.0, 10.5, 12.0])


def test_close_calls_far_from_the_origin(spark):
    # Whole numbers near 10^8: their squares outgrow a double's precision, and many points lie midway between centroids.
    x = np.random.default_rng(0).integers(0, 5, (400, 2)) + 1e8
    seeds = np.array([[1.0, 1.0], [3.0, 1.0], [1.0, 3.0], [3.0, 3.0], [2.0, 2.0]]) + 1e8
    engine, m = fit(spark, list(enumerate(x.tolist())), seeds, max_iter=0)
    nearest = ((x[:, None] - seeds) ** 2).sum(-1).argmin(1)
    assert engine.label_counts([m])[0].sizes.tolist() == np.bincount(nearest, minlength=5).tolist()
