"""Line rules of the point, seed and run-log formats on small made-up lines, odd ones included."""

import pytest

from clusterloom.sources import run_log, seed_text


def point_lines(spark, lines, path="landing/x/f_d2.csv"):
    rows = [(path, i + 1, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string, landed_at timestamp")


def seed_lines(spark, lines, path="seeds/blobs_d2_000001/k3_v0000001.txt"):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)], "path string, line_no int, line string")


def test_seed_file_strict_read(spark):
    lines = seed_lines(spark, ["1;      5, 6", "0;\t205 ,  220\r", "", "2; 2824,2612"])
    sf = seed_text.load_seed_file(lines, "seeds/blobs_d2_000001/k3_v0000001.txt")
    assert sf.centroids() == [[205.0, 220.0], [5.0, 6.0], [2824.0, 2612.0]]
    with pytest.raises(ValueError):
        seed_text.load_seed_file(seed_lines(spark, ["0; 1, 2", "0; 3, 4", "1; 1, 1"]), "seeds/blobs_d2_000001/k3_v0000001.txt")


def test_seed_reader_later_line_wins_and_missing_slots_absent(spark):
    lines = seed_lines(spark, ["0; 1, 2", "0; 3, 4", "2; 5, 6", "1; 7, 8"])
    sf = seed_text.read_seed_file(lines, "seeds/blobs_d2_000001/k3_v0000001.txt")
    assert sf.slots == {0: [3.0, 4.0], 2: [5.0, 6.0]}


def test_seed_file_report_counts(spark):
    report = seed_text.seed_file_report(seed_lines(spark, ["0; 1, 2", "0; 3, 4", "5; 1, 1", "x; 1, 1", ""])).collect()[0]
    assert (report["lines"], report["good"], report["present"], report["repeated"], report["missing"],
            report["out_of_range"], report["accepted"]) == (4, 3, 1, 1, 2, 1, False)


def test_run_log_lines(spark):
    lines = ["1000, 3, 7, 21, 11.5", "1000,\t3,\t7,\t1,\t1.2e+01 ", "", "10, 3, 7, 5, nan", "10, 3, 7, 5, 1, extra", "10, 3, 7, 0, 1"]
    rows = [("h", i + 1, line, None) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "host string, line_no bigint, line string, written_at timestamp")
    got = run_log.run_records(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["passes"], r["seconds"]) for r in got] == [(1, 20, 11.5), (2, 0, 12.0)]
