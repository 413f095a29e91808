"""Queries that label a dataset's points against the centroids of one seed file.

A seed file ``seeds/<dataset>/k<k>_v<n>.txt`` names the dataset it seeds.  By
default the first accepted seed file of the main dataset is used.  The file is
read strictly: every non-blank line well formed, each slot ``0..k-1`` once,
and widths equal to the dataset's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterloom.functions.vectors import euclidean, expanded_distance
from clusterloom.operators import aggregate as A
from clusterloom.operators.assign import all_distances, assign_to_file, margins
from clusterloom.operators.points import usable_points
from clusterloom.session import read_table
from clusterloom.sources.seed_text import SeedFile, first_accepted_file, load_seed_file

MAIN_DATASET = "blobs_d8_main"


def seed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "centroid_lines")


def default_seed_file(spark: SparkSession, folder: str, dataset: str = MAIN_DATASET, min_k: int = 1) -> str:
    """The accepted seed file of ``dataset`` with at least ``min_k`` slots that sorts first by path."""
    lines = seed_lines(spark, folder)
    if min_k > 1:
        lines = lines.where(F.regexp_extract("path", r"/k([0-9]+)_", 1).try_cast("int") >= min_k)
    return first_accepted_file(lines, dataset)


def strict_seed_file(spark: SparkSession, folder: str, path: str | None, min_k: int = 1) -> SeedFile:
    path = path or default_seed_file(spark, folder, min_k=min_k)
    seed = load_seed_file(seed_lines(spark, folder), path)
    if seed.k < min_k:
        raise ValueError(f"seed file {path} has {seed.k} slots, fewer than {min_k}")
    return seed


def points_of(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    pv = read_table(spark, folder, "point_vectors").where(F.col("dataset") == dataset)
    return usable_points(pv)


def assign_nearest(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Every point of the seed file's dataset with its nearest centroid and the distance to it."""
    seed = strict_seed_file(spark, folder, seed_file)
    labelled = assign_to_file(points_of(spark, folder, seed.dataset), seed.centroids(), seed.dataset)
    return labelled.select("point_id", "features", "cluster_id", "distance")


def vector_distance(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Euclidean distance from every point of the dataset to every centroid of the seed file."""
    seed = strict_seed_file(spark, folder, seed_file)
    return all_distances(points_of(spark, folder, seed.dataset), seed.centroids(), seed.dataset, euclidean)


def vector_distance_expanded(spark: SparkSession, folder: str, seed_file: str | None = None, p: int = 2) -> DataFrame:
    """The service's expanded distance ``|N(a) + N(b) - 2 a.b|^(1/p)`` between every point and centroid."""
    seed = strict_seed_file(spark, folder, seed_file)
    return all_distances(
        points_of(spark, folder, seed.dataset), seed.centroids(), seed.dataset, lambda a, b: expanded_distance(a, b, p)
    )


def label_margin(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Nearest and second-nearest centroid of every point and the gap between them."""
    seed = strict_seed_file(spark, folder, seed_file, min_k=2)
    return margins(points_of(spark, folder, seed.dataset), seed.centroids(), seed.dataset)


def _labelled(spark: SparkSession, folder: str, seed_file: str | None):
    seed = strict_seed_file(spark, folder, seed_file)
    return seed, assign_to_file(points_of(spark, folder, seed.dataset), seed.centroids(), seed.dataset)


def cluster_means(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Mean and count of the points labelled to each cluster; empty clusters give no row."""
    seed, labelled = _labelled(spark, folder, seed_file)
    return A.cluster_means(labelled, seed.d).select(F.col("cluster_id").cast("int"), "centroid", "n")


def cluster_cost(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Per cluster of the seed file: its point count, within-cluster sum of squared distances and
    the mean and largest distance to the centroid; empty clusters give no row.

    The sum of squares is the objective Lloyd's passes lower, so it tells how well a seeding fits.
    The grouping has at most ``k`` keys, so each task combines its rows before the shuffle and a
    cluster holding most of the points never becomes one task's work.
    """
    _, labelled = _labelled(spark, folder, seed_file)
    return labelled.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def cluster_partial_sums(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Per UTC day of recording and cluster: element-wise sums and the count, as mergeable state."""
    seed, labelled = _labelled(spark, folder, seed_file)
    daily = labelled.withColumn("day", A.utc_day("recorded_at"))
    return A.partial_sums(daily, seed.d, by=["day"]).select("day", "cluster_id", "sums", "n")


def cluster_merge_partials(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """Per-day partial sums merged into each cluster's centroid: total sums over total count."""
    seed, labelled = _labelled(spark, folder, seed_file)
    daily = A.partial_sums(labelled.withColumn("day", A.utc_day("recorded_at")), seed.d, by=["day"])
    merged = A.centroid_of(A.merge_partials(daily, seed.d))
    return merged.select("cluster_id", "centroid", "n")


def kmeans_step(spark: SparkSession, folder: str, seed_file: str | None = None) -> DataFrame:
    """One pass: new centroid, count and shift of every cluster of the seed file.

    A cluster without points keeps its centroid (count 0, shift 0).
    """
    seed, labelled = _labelled(spark, folder, seed_file)
    means = A.cluster_means(labelled, seed.d)
    old = spark.createDataFrame(
        [(i, c) for i, c in enumerate(seed.centroids())],
        T.StructType([T.StructField("cluster_id", T.IntegerType()), T.StructField("old", T.ArrayType(T.DoubleType()))]),
    )
    step = old.join(means, "cluster_id", "left")
    new = F.coalesce(F.col("centroid"), F.col("old"))
    return step.select(
        "cluster_id",
        new.alias("centroid"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        euclidean(F.col("old"), new).alias("shift"),
    )
