"""Structured Streaming versions of the ingest, labelling and progress jobs.

Every function takes a streaming DataFrame (for example ``readStream`` over a
landing folder of Parquet files) and output and checkpoint folders, and starts
the streaming queries.  Results go to file sinks, which with a checkpoint are
exactly-once, or through ``foreachBatch`` to tables whose readers take each
key's latest batch, so that a replayed batch changes nothing.  Stopping a query
at any point and starting it again with the same checkpoint gives the same
final tables, and a repeated delivery adds nothing because keys are held in
state.

The de-duplication state keeps every key seen, since late rows must still
count however late they are.  On a cluster, run these with the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``) so that state lives
on local disk of the executors and in the checkpoint rather than in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterloom.functions.vectors import finite_vector, width_of
from clusterloom.operators import history as H
from clusterloom.operators.aggregate import utc_day
from clusterloom.operators.assign import attach, single_table, with_nearest
from clusterloom.sources import point_text, run_log
from clusterloom.sources.tables import AppendTable


def _sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def _split(rows: DataFrame, keys: list[str], tables: dict[str, tuple[Column, list[str]]], batch_id: int) -> None:
    """Appends the rows that a batch changed to the tables they belong to, each tagged with the batch.

    ``tables`` gives for each path which rows belong there, and their columns.
    A key delivered before may stand in a table from an earlier batch.  If it
    no longer belongs there, a row marked as withdrawn says so.  The rows are
    computed once for all tables.
    """
    rows = rows.persist()
    try:
        for path, (belongs, columns) in tables.items():
            values = [F.when(belongs, F.col(c)).alias(c) for c in columns]
            changed = rows.where(belongs | (F.col("deliveries") > 1))
            AppendTable(rows.sparkSession, path).append(
                changed.select(*keys, *values, (~belongs).alias("withdrawn"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            )
    finally:
        rows.unpersist()


def _current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The rows of a table kept by :func:`_split`: each key's latest, unless withdrawn."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in (*keys, "batch_id")]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("c")).select(*keys, "c.*")
    return latest.where("not withdrawn").drop("withdrawn")


def _start(keyed: DataFrame, publish: Callable[[DataFrame, int, str], None], out: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = keyed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: publish(batch, batch_id, out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(name).start()


LINE_KEY = ["path", "line_no"]


def publish_point_lines(batch: DataFrame, batch_id: int, out: str) -> None:
    """Writes the lines that a micro-batch changed to the tables ``out/points`` and ``out/quarantine``."""
    rows = point_text.classify_exact_width(point_text.parse_point_lines(batch)).withColumn("features", F.col("values"))
    status = F.col("status")
    tables = {
        os.path.join(out, "points"): (status == "valid", ["point_id", "features"]),
        os.path.join(out, "quarantine"): (status == "rejected", ["line", "reason"]),
    }
    _split(rows, LINE_KEY, tables, batch_id)


def ingest_point_lines(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keeps the typed point table and the quarantine of one stream of point lines.

    Per (path, line_no) the smallest line text seen so far is kept as running
    state, so the winner among differing copies does not depend on arrival
    order.  Every micro-batch appends the valid lines it changed to
    ``out/points`` and the rejected ones to ``out/quarantine``.  A replayed
    batch appends the same rows again, which changes nothing for
    :func:`ingested_point_lines`.
    """
    keyed = stream.groupBy(*LINE_KEY).agg(F.min("line").alias("line"), F.min("landed_at").alias("landed_at"), F.count("*").alias("deliveries"))
    return [_start(keyed, publish_point_lines, out, checkpoint, "point_lines", available_now)]


def ingested_point_lines(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The current typed points and quarantine written by :func:`ingest_point_lines`."""
    return _current(spark, os.path.join(out, "points"), LINE_KEY), _current(spark, os.path.join(out, "quarantine"), LINE_KEY)


RUN_KEY = ["host", "line_no"]


def publish_run_log(batch: DataFrame, batch_id: int, out: str) -> None:
    """Writes the log lines that a micro-batch changed to the tables ``out/records`` and ``out/quarantine``."""
    rows = run_log.parse_run_log(batch)
    bad = F.col("reason").isNotNull()
    fields = [c for c in run_log.RECORD_COLUMNS if c not in RUN_KEY]
    tables = {
        os.path.join(out, "records"): (~F.col("blank") & ~bad, [*fields, "written_at"]),
        os.path.join(out, "quarantine"): (~F.col("blank") & bad, ["line", "reason", "written_at"]),
    }
    _split(rows, RUN_KEY, tables, batch_id)


def ingest_run_log(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keeps the typed run-log table and the quarantine of one stream of run-log lines.

    Per (host, line_no) the earliest written copy (ties: smallest text) is kept
    as running state, whatever the arrival order.  Every micro-batch appends the
    records it changed to ``out/records`` and the lines that do not parse to
    ``out/quarantine``; :func:`ingested_run_log` reads both.
    """
    first = F.min(F.struct(F.col("written_at").alias("written_at"), F.col("line").alias("line"))).alias("first")
    keyed = stream.groupBy(*RUN_KEY).agg(first, F.count("*").alias("deliveries")).select(*RUN_KEY, "first.line", "first.written_at", "deliveries")
    return [_start(keyed, publish_run_log, out, checkpoint, "run_log", available_now)]


def ingested_run_log(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The current run records and quarantined lines written by :func:`ingest_run_log`."""
    return _current(spark, os.path.join(out, "records"), RUN_KEY), _current(spark, os.path.join(out, "quarantine"), RUN_KEY)


def labelled_points(stream: DataFrame, dataset: str, centroids) -> DataFrame:
    """Distinct usable rows of one dataset, each with its nearest centroid (ties to the lowest id).

    The centroids are a small static table joined to the stream on the dataset.
    """
    rows = (
        stream.where(F.col("dataset") == dataset)
        .withColumn("width", width_of("dataset"))
        .where(finite_vector("features", "width"))
        .dropDuplicates(["dataset", "point_id", "features", "recorded_at"])
    )
    table = single_table(stream.sparkSession, dataset, centroids)
    return with_nearest(attach(rows, table)).select("point_id", "features", "recorded_at", "cluster_id")


def label_points(stream: DataFrame, dataset: str, centroids, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Appends every distinct usable row of ``dataset`` with its label to ``out``."""
    return _sink(labelled_points(stream, dataset, centroids), out, checkpoint, "label_points", available_now)


def cluster_counts_daily(stream: DataFrame, dataset: str, centroids, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keeps points per (UTC day of recording, cluster) and writes the whole count table after every batch.

    Counts are running state with no watermark, so rows arriving late still
    count in their own day.  Each batch writes a new version of the table at
    ``out``; the latest complete version is the result.
    """
    from clusterloom.sources.tables import VersionedTable

    counts = (
        labelled_points(stream, dataset, centroids)
        .withColumn("day", utc_day("recorded_at"))
        .groupBy("day", "cluster_id")
        .agg(F.count(F.lit(1)).alias("points"))
    )
    spark = stream.sparkSession
    table = VersionedTable(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("day", "cluster_id", "points"))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("cluster_counts_daily").start()


def run_progress_report(history: DataFrame) -> DataFrame:
    """Per run: last complete pass, its largest move from the pass before, settled, and distinct triples."""
    h = H.distinct_history(history)
    status = H.iteration_status(h)
    last = status.where("complete_common").groupBy("run_key").agg(F.max("iteration").alias("last_complete"))
    shifts = H.complete_pass_shifts(h).select("run_key", F.col("iteration").alias("last_complete"), F.col("max_shift").alias("last_shift"))
    rows = h.groupBy("run_key").agg(F.count(F.lit(1)).alias("rows"))
    return (
        rows.join(last, "run_key", "left")
        .join(shifts, ["run_key", "last_complete"], "left")
        .select("run_key", "last_complete", "last_shift", (F.col("last_shift") == 0).alias("settled"), "rows")
    )


HISTORY_BUCKETS = 64


def run_progress(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Tracks running fits from their pass history as it is written.

    Each micro-batch appends its rows to ``out/history`` (copies are harmless:
    the report counts each triple once, earliest write first) and writes the
    refreshed progress of the runs it touched to ``out/progress`` tagged with
    the batch id.  A run's current progress is its row from the latest batch.
    The history is partitioned by a hash bucket of the run key, so a batch
    re-reads only the buckets of the runs it touched, not the whole history.
    """
    spark = stream.sparkSession
    history_path = os.path.join(out, "history")
    progress = AppendTable(spark, os.path.join(out, "progress"))
    bucket = F.pmod(F.xxhash64("run_key"), F.lit(HISTORY_BUCKETS)).cast("int")

    def update(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_bucket", bucket)
        touched = tagged.select("run_key", "_bucket").distinct()
        buckets = [r["_bucket"] for r in touched.select("_bucket").distinct().collect()]
        tagged.write.mode("append").partitionBy("_bucket").parquet(history_path)
        current = (
            spark.read.parquet(history_path)
            .where(F.col("_bucket").isin(buckets))
            .join(touched.select("run_key"), "run_key", "left_semi")
            .drop("_bucket")
        )
        progress.append(run_progress_report(current).withColumn("batch_id", F.lit(batch_id)))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("run_progress").start()


def current_progress(spark: SparkSession, out: str) -> DataFrame:
    """The latest progress row of every run written by :func:`run_progress`."""
    rows = spark.read.parquet(os.path.join(out, "progress"))
    latest = rows.groupBy("run_key").agg(F.max_by(F.struct("last_complete", "last_shift", "settled", "rows"), "batch_id").alias("p"))
    return latest.select("run_key", "p.last_complete", "p.last_shift", "p.settled", "p.rows")
