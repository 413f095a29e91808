"""Partial state merges into the weighted mean, for any split of the points."""

import pytest

from clusterloom.operators import aggregate as A


def test_weighted_merge_is_not_a_mean_of_means(spark):
    partials = spark.createDataFrame([(0, [3.0], 2), (0, [9.0], 1)], "cluster_id int, sums array<double>, n bigint")
    merged = A.centroid_of(A.merge_partials(partials, 1)).collect()[0]
    assert merged["centroid"] == [4.0] and merged["n"] == 3


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partials_merge_to_cluster_means(spark, parts):
    rows = [(i % parts, i % 3, [float(i), float(i * i % 17)]) for i in range(200)]
    df = spark.createDataFrame(rows, "part int, cluster_id int, features array<double>")
    merged = A.centroid_of(A.merge_partials(A.partial_sums(df, 2, by=["part"]), 2))
    means = {r["cluster_id"]: r["centroid"] for r in A.cluster_means(df, 2).collect()}
    for r in merged.collect():
        assert r["centroid"] == pytest.approx(means[r["cluster_id"]], rel=1e-12)
