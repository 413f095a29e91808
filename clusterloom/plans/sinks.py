"""Writing points, centroids and labels as the service's text files, and reading them back.

Each run writes a new version ``v=<n>`` under its output folder, so it can be
repeated; the highest version replaces the earlier ones, which stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.operators import history as H
from clusterloom.operators.assign import assign_to_file
from clusterloom.operators.points import usable_points
from clusterloom.session import read_table
from clusterloom.sources import text_formats as TF
from clusterloom.sources.seed_text import read_seed_file
from clusterloom.sources.tables import new_version, scratch_table_path


def sink_points_text(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Writes every dataset's points as ``id,x1,...,xd`` lines, one folder per dataset, and reads them back."""
    out = new_version(spark, out_path or scratch_table_path(spark, "point_files"))
    points = usable_points(read_table(spark, folder, "point_vectors"))
    TF.write_split_lines(points, TF.point_line(), out, group="dataset", order=["point_id"])
    return TF.read_points(spark, out).select("dataset", "point_id", "features")


def final_history_centroids(spark: SparkSession, folder: str) -> DataFrame:
    h = H.distinct_history(read_table(spark, folder, "pass_history"))
    return H.final_centroids(h, "complete").where((F.col("cluster_id") >= 0) & (F.col("cluster_id") < F.col("k")))


def sink_centroids_keyed(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Writes each run's final centroids as one keyed text file and reads the files back."""
    out = new_version(spark, out_path or scratch_table_path(spark, "keyed_centroids"))
    final = final_history_centroids(spark, folder)
    TF.write_lines(final, TF.keyed_line(), out, group="run_key", order=["cluster_id"])
    return TF.read_keyed(spark, out).select("run_key", "cluster_id", "centroid")


def sink_centroids_list(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Writes each run's final centroids as one list file, line ``i`` holding cluster ``i``, and reads it back."""
    out = new_version(spark, out_path or scratch_table_path(spark, "listed_centroids"))
    final = final_history_centroids(spark, folder)
    TF.write_lines(final, TF.list_line(), out, group="run_key", order=["cluster_id"])
    return TF.read_list_files(spark, out).select("run_key", "position", "centroid")


def sink_assignments_text(spark: SparkSession, folder: str, seed_file: str | None = None,
                          out_path: str | None = None) -> DataFrame:
    """Labels the seed file's dataset against the file's slots and writes ``(cid, [x1, ...])`` lines in parallel.

    The seed file is read like the service's reader (first ``k`` lines, later
    line wins, unwritten slots absent) and must match the dataset's width.
    Returns the written lines read back.
    """
    from clusterloom.functions.vectors import width_of
    from clusterloom.plans.seed_queries import default_seed_file

    path = seed_file or default_seed_file(spark, folder)
    lines = read_table(spark, folder, "centroid_lines")
    probe = read_seed_file(lines, path)
    width = spark.range(1).select(width_of(F.lit(probe.dataset))).collect()[0][0]
    sf = read_seed_file(lines, path, width=width)
    pv = read_table(spark, folder, "point_vectors").where(F.col("dataset") == sf.dataset)
    labelled = assign_to_file(usable_points(pv), sf.slots, sf.dataset)
    out = new_version(spark, out_path or scratch_table_path(spark, "assignments"))
    labelled.select(TF.assignment_line().alias("value")).write.mode("errorifexists").text(out)
    return TF.read_assignments(spark, out)
