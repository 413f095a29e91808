"""The jobs over one point file: which points they use, what they leave on disk, and repeated runs."""

import os
from hashlib import md5

import numpy as np
import pytest
from clusterloom.plans import  lloyd, sinks
from clusterloom.sources.tables import newest_version
from clusterloom.sources.text_formats import read_keyed


def children(path):
    return sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))


def test_second_write_replaces_the_first(spark, sf001, tmp_path):
    first = sinks.sink_centroids_keyed(spark, sf001, str(tmp_path)).count()
    assert sinks.sink_centroids_keyed(spark, sf001, str(tmp_path)).count() == first
    assert children(tmp_path) == ["v=0", "v=1"]


def test_labels_of_models_in_small_batches(spark, monkeypatch):
    points = spark.range(40).selectExpr("'a' AS dataset", "id AS point_id", "array(cast(id AS double)) AS features")
    models = [lloyd.Model(i, "a", np.array([[0.0], [10.0 * (i + 1)]]), lloyd.FitOptions(max_iter=0)) for i in range(5)]
    engine = lloyd.LloydEngine(spark, lloyd.prepare_points(points))
    engine.fit(models)
    usual = sorted(map(str, engine.labels(models).collect()))
    monkeypatch.setattr(lloyd, "MAX_BROADCAST_BYTES", 300)
    assert sorted(map(str, engine.labels(models).collect())) == usual and len(usual) == 200


def test_newest_version_replaces_earlier_output(spark, sf001, tmp_path):
    out = str(tmp_path / "centroids")
    assert newest_version(spark, out) is None
    sinks.sink_centroids_keyed(spark, sf001, out)
    written = sinks.sink_centroids_keyed(spark, sf001, out)
    (tmp_path / "centroids" / "v=2").mkdir()  # a write that never ended
    newest = newest_version(spark, out)
    assert newest.endswith("v=1")
    read = read_keyed(spark, newest).select(*written.columns)
    assert read.count() == written.count() > 0 == read.exceptAll(written).count()
