"""The tables that the ingest streams keep, across a stop, late copies and a replayed batch."""

import datetime

from clusterloom.streaming import streams

LINES = "path string, line_no bigint, line string, landed_at timestamp"
LOG = "host string, line_no bigint, line string, written_at timestamp"
NOON = datetime.datetime(2026, 3, 2, 12)
FILE = "landing/a/a_d2.csv"

# Deliveries made up for these tests.  Lines 3 and 4 change sides when another copy arrives; the smaller text counts.
POINTS = [
    [(1, "1,2.5,3"), (2, "x,1,2"), (3, "7,1,1"), (4, "8,1"), (5, "  ")],
    [(1, "1,2.5,3"), (3, "7,1"), (4, "8,0,1"), (6, "9,nan,1")],
    [(4, "8,1"), (7, "10,1e1,-2")],
]
VALID = {(1, 1, (2.5, 3.0)), (4, 8, (0.0, 1.0)), (7, 10, (10.0, -2.0))}
REJECTED = {(2, "x,1,2"), (3, "7,1"), (6, "9,nan,1")}


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def run(spark, start, folder, schema, out, checkpoint):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
    for query in start(stream, str(out), str(checkpoint)):
        query.awaitTermination()


def point_tables(spark, out):
    points, quarantine = streams.ingested_point_lines(spark, str(out))
    rejected = quarantine.collect()
    assert all(r["reason"] for r in rejected)
    return [(r["line_no"], r["point_id"], tuple(r["features"])) for r in points.collect()], [(r["line_no"], r["line"]) for r in rejected]


def test_point_tables_after_stops(spark, tmp_path):
    for batch in POINTS:
        land(spark, tmp_path / "in", [(FILE, n, line, NOON) for n, line in batch], LINES)
        run(spark, streams.ingest_point_lines, tmp_path / "in", LINES, tmp_path / "out", tmp_path / "progress")
    valid, rejected = point_tables(spark, tmp_path / "out")
    assert (sorted(valid), sorted(rejected)) == (sorted(VALID), sorted(REJECTED))


def test_replayed_batches_change_nothing(spark, tmp_path):
    copies = {}
    for batch_id, batch in enumerate(POINTS):
        for n, line in batch:
            copies.setdefault(n, []).append(line)
        changed = [(FILE, n, min(copies[n]), NOON, len(copies[n])) for n, _ in batch]
        for _ in range(2):
            streams.publish_point_lines(spark.createDataFrame(changed, LINES + ", deliveries bigint"), batch_id, str(tmp_path))
    valid, rejected = point_tables(spark, tmp_path)
    assert (sorted(valid), sorted(rejected)) == (sorted(VALID), sorted(REJECTED))


def test_run_log_tables_after_a_stop(spark, tmp_path):
    later = NOON + datetime.timedelta(hours=1)
    batches = [
        [("h", 1, "100, 3, 7, 5, 1.5", later), ("h", 2, "100, 3", NOON), ("h", 3, "", NOON)],
        [("h", 1, "broken", NOON), ("h", 4, "100, 3, 7, 5, 2", NOON), ("h", 4, "100, 3, 7, 5, 2", NOON)],
    ]
    for batch in batches:
        land(spark, tmp_path / "in", batch, LOG)
        run(spark, streams.ingest_run_log, tmp_path / "in", LOG, tmp_path / "out", tmp_path / "progress")
    records, quarantine = streams.ingested_run_log(spark, str(tmp_path / "out"))
    assert [(r["line_no"], r["n_rows"], r["passes"], r["seconds"]) for r in records.collect()] == [(4, 100, 4, 2.0)]
    assert sorted((r["line_no"], r["line"]) for r in quarantine.collect()) == [(1, "broken"), (2, "100, 3")]
