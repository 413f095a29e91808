"""The append-only run log: text lines ``rows, columns, k, passes, seconds``.

The table ``run_log_lines`` holds ``host, line_no, line, written_at``.  The
writer logs one more pass than it ran, so the true pass count is the logged
count minus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.functions import text as T

RECORD_COLUMNS = ["host", "line_no", "n_rows", "n_dims", "k", "passes", "seconds"]


def distinct_log_lines(lines: DataFrame) -> DataFrame:
    """One row per (host, line_no): the earliest written copy (ties: smallest text)."""
    first = F.min(F.struct(F.col("written_at").alias("written_at"), F.col("line").alias("line"))).alias("first")
    return lines.groupBy("host", "line_no").agg(first).select("host", "line_no", "first.line", "first.written_at")


def parse_run_log(lines: DataFrame) -> DataFrame:
    """Adds ``blank``, the typed fields and ``reason`` (null for a valid record) to each line."""
    fields = T.tokens("line", ",")
    ints = [F.get(fields, i) for i in range(4)]
    secs = F.get(fields, 4)
    ints_ok = F.forall(F.slice(fields, 1, 4), lambda t: t.rlike(T.UNSIGNED))
    seconds = secs.try_cast("double")
    typed = [
        ints[0].try_cast("bigint").alias("n_rows"),
        ints[1].try_cast("int").alias("n_dims"),
        ints[2].try_cast("int").alias("k"),
        ints[3].try_cast("int").alias("logged"),
        seconds.alias("seconds"),
    ]
    parsed = lines.withColumn("blank", T.is_blank("line")).select("*", *typed)
    in_range = F.col("n_rows").isNotNull() & F.col("n_dims").isNotNull() & F.col("k").isNotNull() & F.col("logged").isNotNull()
    reason = (
        F.when(F.size(fields) != 5, F.lit("field_count"))
        .when(~ints_ok | ~in_range, F.lit("bad_integer"))
        .when(~secs.rlike(T.DECIMAL) | F.isnan(F.col("seconds")) | (F.abs("seconds") == float("inf")) | (F.col("seconds") < 0), F.lit("bad_seconds"))
        .when(F.col("logged") < 1, F.lit("no_passes"))
    )
    return (
        parsed.withColumn("reason", F.when(~F.col("blank"), reason))
        .withColumn("passes", (F.col("logged") - 1).cast("int"))
    )


def run_records(lines: DataFrame) -> DataFrame:
    """Valid run records, one per (host, line_no), with ``written_at``."""
    parsed = parse_run_log(distinct_log_lines(lines))
    return parsed.where(~F.col("blank") & F.col("reason").isNull()).select(*RECORD_COLUMNS, "written_at")


def ingest_run_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed run records and the rejected non-blank lines with a reason."""
    return split_parsed(parse_run_log(distinct_log_lines(lines)))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records and rejected non-blank lines of already parsed log lines."""
    records = parsed.where(~F.col("blank") & F.col("reason").isNull()).select(*RECORD_COLUMNS, "written_at")
    rejects = parsed.where(~F.col("blank") & F.col("reason").isNotNull()).select("host", "line_no", "line", "reason", "written_at")
    return records, rejects
