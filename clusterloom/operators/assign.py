"""Nearest-centroid assignment: a broadcast equi-join of points with their model's centroids.

Centroids are a small table with one row per model: the model's source
(the dataset whose points it clusters), an optional id bound and width, and
``cents``, an ``array<struct<cluster_id int, centroid array<double>>>``.
Points are joined to it on the source column.  The centroid table is
broadcast only after its size is checked; points are never shuffled for the
assignment, and the distance is a higher-order function inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterloom.functions.vectors import nearest, ranked_centroids

MAX_BROADCAST_BYTES = 64 << 20

CENTS_TYPE = T.ArrayType(
    T.StructType([T.StructField("cluster_id", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.DoubleType()))])
)
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("_src", T.StringType()),
        T.StructField("_model", T.IntegerType()),
        T.StructField("_max_rows", T.LongType()),
        T.StructField("_dims", T.IntegerType()),
        T.StructField("cents", CENTS_TYPE),
    ]
)


def payload_bytes(centroid_sets: Iterable[Sequence[Sequence[float]]]) -> int:
    return sum(8 * len(c) + 16 for cs in centroid_sets for c in cs)


def centroid_table(spark: SparkSession, entries: Sequence[tuple]) -> DataFrame:
    """Builds the broadcastable centroid table.

    ``entries`` are ``(source, model, max_rows, dims, centroids)`` where
    ``centroids`` is a list of vectors (slot ``i`` is cluster ``i``) or a dict
    from cluster id to vector.
    """
    rows = []
    for src, model, max_rows, dims, cents in entries:
        items = cents.items() if isinstance(cents, dict) else enumerate(cents)
        rows.append((src, int(model), max_rows, dims, [(int(i), [float(x) for x in c]) for i, c in items]))
    size = payload_bytes([[c for _, c in r[4]] for r in rows])
    if size > MAX_BROADCAST_BYTES:
        raise ValueError(f"centroid table of {size} bytes exceeds the broadcast budget of {MAX_BROADCAST_BYTES}")
    return spark.createDataFrame(rows, TABLE_SCHEMA)


def attach(points: DataFrame, table: DataFrame, source_col: str = "dataset", features: str = "features") -> DataFrame:
    """Joins points to the centroid table of their source and applies each model's id bound and width.

    A model with a width sees only points holding at least that many coordinates.

    Adds ``_model``, ``cents`` and ``f`` (the features the model sees).
    """
    joined = points.join(F.broadcast(table), points[source_col] == table["_src"])
    bounded = joined.where(
        (F.col("_max_rows").isNull() | (F.col("point_id") < F.col("_max_rows")))
        & (F.col("_dims").isNull() | (F.size(F.col(features)) >= F.col("_dims")))
    )
    f = F.when(F.col("_dims").isNull(), F.col(features)).otherwise(F.slice(F.col(features), 1, F.col("_dims")))
    return bounded.withColumn("f", f).drop("_src", "_max_rows", "_dims")


def with_nearest(attached: DataFrame) -> DataFrame:
    """Adds ``cluster_id`` and ``distance`` of the nearest centroid (ties to the lowest id)."""
    best = nearest("f", "cents")
    return attached.withColumn("_best", best).select(
        "*", F.col("_best.cluster_id").alias("cluster_id"), F.sqrt(F.col("_best.d2")).alias("distance")
    ).drop("_best")


def single_table(spark: SparkSession, source: str, centroids) -> DataFrame:
    return centroid_table(spark, [(source, 0, None, None, centroids)])


def assign_to_file(points: DataFrame, centroids, source: str) -> DataFrame:
    """Labels every point of ``source`` with its nearest centroid.

    Returns the point columns plus ``cluster_id`` and ``distance``.
    """
    table = single_table(points.sparkSession, source, centroids)
    return with_nearest(attach(points, table)).drop("_model", "cents", "f")


def margins(points: DataFrame, centroids, source: str) -> DataFrame:
    """Nearest and second-nearest centroid of every point, and the gap between their distances."""
    table = single_table(points.sparkSession, source, centroids)
    ranked = attach(points, table).withColumn("_r", ranked_centroids("f", "cents"))
    first, second = F.get("_r", 0), F.get("_r", 1)
    return ranked.select(
        "point_id",
        "features",
        first["cluster_id"].alias("nearest"),
        second["cluster_id"].alias("second"),
        (F.sqrt(second["d2"]) - F.sqrt(first["d2"])).alias("margin"),
    )


def all_distances(points: DataFrame, centroids, source: str, distance) -> DataFrame:
    """One row per point and centroid with ``distance(features, centroid)``.

    The fan-out is ``k`` rows per point, produced by ``inline`` of the
    broadcast centroid list, not by a join of two large inputs.
    """
    table = single_table(points.sparkSession, source, centroids)
    exploded = attach(points, table).select("point_id", "features", F.inline("cents"))
    return exploded.select(
        "point_id", "features", "cluster_id", distance(F.col("features"), F.col("centroid")).alias("distance")
    )
