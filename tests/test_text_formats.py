"""Every text format the service writes reads back to the same values."""

import os
import tempfile

from clusterloom.sources import text_formats as TF

ODD_VALUES = [0.1, -2.5, 1e7, 1.0e-300, 123456789.123456, -0.0, 4.0]


def test_point_lines_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="points-"), "p")
    rows = [("ds_a", 1, ODD_VALUES), ("ds_a", -7, [1.0] * 7), ("ds_b", 3, [2.0] * 7)]
    df = spark.createDataFrame(rows, "dataset string, point_id bigint, features array<double>")
    df.select("dataset", TF.point_line().alias("value")).write.partitionBy("dataset").text(out)
    back = sorted((r["dataset"], r["point_id"], r["features"]) for r in TF.read_points(spark, out).collect())
    assert back == sorted(rows)


def test_keyed_and_list_round_trip_in_cluster_order(spark):
    base = tempfile.mkdtemp(prefix="cents-")
    rows = [("r1", j, [float(j) + x for x in ODD_VALUES]) for j in (2, 0, 1)] + [("r2", 0, [5.0] * 7)]
    df = spark.createDataFrame(rows, "run_key string, cluster_id int, centroid array<double>")
    TF.write_lines(df, TF.keyed_line(), os.path.join(base, "keyed"), group="run_key", order=["cluster_id"])
    TF.write_lines(df, TF.list_line(), os.path.join(base, "list"), group="run_key", order=["cluster_id"])
    keyed = sorted((r["run_key"], r["cluster_id"], r["centroid"]) for r in TF.read_keyed(spark, os.path.join(base, "keyed")).collect())
    listed = sorted((r["run_key"], r["position"], r["centroid"]) for r in TF.read_list_files(spark, os.path.join(base, "list")).collect())
    assert keyed == sorted(rows)
    assert listed == sorted(rows)


def test_assignment_lines_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="assign-"), "a")
    rows = [(3, ODD_VALUES), (0, [1.5, 2.5])]
    df = spark.createDataFrame(rows, "cluster_id int, features array<double>")
    df.select(TF.assignment_line().alias("value")).write.text(out)
    back = sorted((r["cluster_id"], r["features"]) for r in TF.read_assignments(spark, out).collect())
    assert back == sorted(rows)


def test_number_of_point_files_follows_the_data(spark, tmp_path):
    small = spark.range(40).selectExpr("concat('small_', id % 20) AS dataset", "id AS point_id", "array(id / 3) AS features")
    large = spark.range(60_000).selectExpr("'large' AS dataset", "id AS point_id", "array(id / 3) AS features")
    points = small.unionByName(large).repartition(8)
    TF.write_split_lines(points, TF.point_line(), str(tmp_path / "few"), "dataset", ["point_id"])
    assert len(list((tmp_path / "few").glob("*/*.txt"))) <= 21 + 1
    small_tasks = {"advisoryPartitionSizeInBytes": "100k", "coalescePartitions.minPartitionSize": "50k", "coalescePartitions.parallelismFirst": "false"}
    for name, value in small_tasks.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    try:
        TF.write_split_lines(points, TF.point_line(), str(tmp_path / "more"), "dataset", ["point_id"])
    finally:
        for name in small_tasks:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    assert len(list((tmp_path / "more").glob("dataset=large/*.txt"))) > 2
    assert len(list((tmp_path / "more").glob("dataset=small_*/*.txt"))) <= 20 + 2
    back = TF.read_points(spark, str(tmp_path / "more")).select("dataset", "point_id", "features")
    assert back.exceptAll(points).count() == 0 == points.exceptAll(back).count()
