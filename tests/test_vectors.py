import math

import pytest
from pyspark.sql import functions as F

from clusterloom.functions import vectors as V


def one(spark, expr, a, b=None):
    schema = "a array<double>, b array<double>"
    df = spark.createDataFrame([(a, b)], schema)
    return df.select(expr.alias("x")).collect()[0]["x"]


def test_euclidean(spark):
    assert one(spark, V.euclidean(F.col("a"), F.col("b")), [1.0, 2.0], [4.0, 6.0]) == 5.0


@pytest.mark.parametrize("p,expected", [(1, 1.0), (2, 5.0), (3, 3.332222)])
def test_power_norm_takes_abs_outside_the_sum(spark, p, expected):
    assert one(spark, V.power_norm(F.col("a"), p), [3.0, -4.0]) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("p,expected", [(1, 19.0), (2, 5.0), (3, 6.357861)])
def test_expanded_distance(spark, p, expected):
    got = one(spark, V.expanded_distance(F.col("a"), F.col("b"), p), [1.0, 2.0], [4.0, 6.0])
    assert got == pytest.approx(expected, abs=1e-6)


def test_nearest_tie_goes_to_lowest_id(spark):
    df = spark.createDataFrame(
        [([1.0], [(2, [2.0]), (0, [0.0])])],
        "f array<double>, cents array<struct<cluster_id:int, centroid:array<double>>>",
    )
    best = df.select(V.nearest("f", "cents").alias("b")).collect()[0]["b"]
    assert best["cluster_id"] == 0 and best["d2"] == 1.0


def test_finite_vector_rejects_nulls_and_non_finite(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([1.0, math.nan],), ([1.0, math.inf],), (None,), ([1.0],)]
    df = spark.createDataFrame(rows, "v array<double>")
    got = [r["ok"] for r in df.select(V.finite_vector("v", 2).alias("ok")).collect()]
    assert got == [True, False, False, False, False, False]


def test_width_of_dataset_name(spark):
    df = spark.createDataFrame([("blobs_d8_main",), ("blobs_d64_000013",), ("plain",)], "n string")
    assert [r["w"] for r in df.select(V.width_of("n").alias("w")).collect()] == [8, 64, None]
