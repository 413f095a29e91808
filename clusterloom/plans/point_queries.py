"""Queries over the typed point table: quality checks, profiles, equality, norms, seeds, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.functions.text import strip_ascii_ws
from clusterloom.functions.vectors import power_norm, without_negative_zero
from clusterloom.operators import points as P
from clusterloom.operators.ranking import rank_within
from clusterloom.operators.scaling import coordinate_scales, scale_points
from clusterloom.operators.seeding import draw_ids, lookup_vectors, sample_seeds
from clusterloom.session import read_table
from clusterloom.sources.tables import VersionedTable, new_version, scratch_table_path


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_vectors")


def check_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot be clustered (null vector, wrong length, null element, non-finite), with the reason."""
    return P.check_dimensions(_points(spark, folder))


def filter_row_prefix(spark: SparkSession, folder: str, rows: int = 1000) -> DataFrame:
    """Every row with ``point_id <= rows - 1``, in every dataset, as delivered."""
    return P.filter_row_prefix(_points(spark, folder), rows).select(*P.POINT_COLUMNS)


def project_dimensions(spark: SparkSession, folder: str, d: int = 2) -> DataFrame:
    """The first ``d`` coordinates of every point; fails if a dataset with points is narrower."""
    return P.project_dimensions(_points(spark, folder), d)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: rows, distinct rows, usable points, rejects by reason, id range and holes."""
    return P.dataset_profile(_points(spark, folder))


def duplicate_point_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids holding two or more different vectors, with the count and the smallest vector."""
    return P.duplicate_point_ids(_points(spark, folder))


def vector_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Every point with the smallest id and count of the points holding an equal vector."""
    return P.vector_equals(_points(spark, folder))


def vector_norm(spark: SparkSession, folder: str, p: int = 2) -> DataFrame:
    """The service's power norm ``|sum x_i^p|^(1/p)`` of every point."""
    return P.vector_norms(_points(spark, folder), lambda v: power_norm(v, p))


def sort_by_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's points ranked by Euclidean norm, then id, then vector.

    The rank comes from a global range-partitioned sort, so the largest dataset
    is spread over many tasks instead of one window partition.
    """
    usable = P.usable_points(_points(spark, folder))
    normed = usable.withColumn("norm", F.sqrt(F.aggregate(F.transform("features", lambda x: x * x), F.lit(0.0), lambda a, b: a + b)))
    ranked = rank_within(normed, ["dataset"], [F.col("norm"), F.col("point_id"), F.col("features")])
    return ranked.select("dataset", "rank", "point_id", "features", "norm")


def approx_distinct_vectors(spark: SparkSession, folder: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct vectors per dataset: a HyperLogLog++ estimate, exact for datasets under ``exact_below`` points.

    The estimate is a mergeable sketch built map-side; only the small datasets
    pay for an exact distinct count.
    """
    usable = P.usable_points(_points(spark, folder)).withColumn("value", without_negative_zero("features"))
    hashed = usable.withColumn("h", F.xxhash64("value"))
    per = hashed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("points"), F.approx_count_distinct("h", rsd).alias("estimate")
    )
    small = per.where(F.col("points") < exact_below).select("dataset")
    exact = usable.join(small, "dataset", "left_semi").groupBy("dataset").agg(F.count_distinct("value").alias("exact"))
    return per.join(exact, "dataset", "left").select(
        "dataset", "points", F.coalesce("exact", "estimate").cast("bigint").alias("distinct_vectors")
    )


def upsert_point_vectors(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merges every delivered row into a table keyed by (dataset, point_id); the latest recorded row wins.

    The merged table is written as a new version of ``table_path`` (a fresh
    folder under the work folder by default) and read back.
    """
    table = VersionedTable(spark, table_path or scratch_table_path(spark, "point_table"))
    merged = P.upsert_points(table.read(), _points(spark, folder))
    return table.write(merged)


def seed_sample_rows(spark: SparkSession, folder: str, k: int = 7, seed: int = 42) -> DataFrame:
    """Per dataset, the first ``min(k, points)`` points by digest of ``seed:point_id`` (ties by vector)."""
    usable = P.usable_points(_points(spark, folder))
    return sample_seeds(usable, ["dataset"], k, seed).select("dataset", "cluster_id", "point_id", "centroid")


def seed_random_ids(spark: SparkSession, folder: str, k: int = 7, seed: int = 42) -> DataFrame:
    """Per dataset, ``min(k, R)`` ids drawn from ``[0, R)`` by digest, R one above the largest id; each with its point."""
    usable = P.usable_points(_points(spark, folder))
    ranges = usable.groupBy("dataset").agg((F.max(F.when(F.col("point_id") >= 0, F.col("point_id"))) + 1).alias("R"))
    ranges = ranges.where(F.col("R").isNotNull()).withColumn("k", F.least(F.lit(k), F.col("R")).cast("int"))
    drawn = draw_ids(ranges, ["dataset"], seed)
    return lookup_vectors(drawn, usable, ["dataset"], ["dataset", "cluster_id"])


def clean_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with ``dataset`` and ``init`` trimmed and lower-cased."""
    norm = requests.dropDuplicates(["request_id"])
    return norm.withColumn("dataset", F.lower(strip_ascii_ws("dataset"))).withColumn("init", F.lower(strip_ascii_ws("init")))


def seed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every id-seeded request, the vector of each listed seed id; list position is the cluster id."""
    requests = clean_requests(read_table(spark, folder, "fit_requests"))
    wanted = requests.where((F.col("init") == "ids") & F.col("seed_ids").isNotNull()).select(
        "request_id", "dataset", F.posexplode("seed_ids").alias("cluster_id", "point_id")
    )
    usable = P.usable_points(_points(spark, folder))
    looked = lookup_vectors(wanted, usable, ["dataset"], ["request_id", "cluster_id"])
    return looked.select("request_id", F.col("cluster_id").cast("int"), "point_id", "centroid")


def standardize_points(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Every point with its coordinates scaled to mean 0 and standard deviation 1 within its dataset.

    The means and deviations are written under ``out_path``, a new version for
    each run, so that later points can be scaled alike.
    """
    points = P.usable_points(read_table(spark, folder, "point_vectors"))
    out = new_version(spark, out_path or scratch_table_path(spark, "coordinate_scales"))
    coordinate_scales(points).write.parquet(out)
    return scale_points(points, spark.read.parquet(out)).select("dataset", "point_id", "scaled")
