"""The stored outcomes of submitted fits, joined back to their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.session import read_table

OUTCOME = ["error", "passes", "converged", "cost", "seconds"]


def fit_request_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request and repeat, also those never run: its status, outcome and all reasons of failure.

    Of several outcomes of a repeat the latest counts.  Ties go to the one that
    sorts first by error, passes, converged, cost and seconds, nulls first.
    ``reasons`` holds the errors of all failed tries in order.
    """
    requests = read_table(spark, folder, "fit_requests").dropDuplicates(["request_id"])
    asked = requests.where("repeats >= 1").select(
        "request_id", "dataset", "k", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("repeat")
    )
    # The order of structs is that of their fields, with nulls first, so the smallest one is the latest outcome.
    latest = F.min(F.struct((-F.unix_micros("written_at")).alias("age"), *OUTCOME))
    failure = F.when(F.col("error").isNotNull(), F.struct("written_at", "error"))
    tries = (
        read_table(spark, folder, "fit_results")
        .distinct()
        .groupBy("request_id", "repeat")
        .agg(latest.alias("last"), F.array_sort(F.collect_list(failure)).alias("failures"))
    )
    status = (
        F.when(F.col("last").isNull(), "missing").when(F.col("last.error").isNull(), "done").otherwise("failed")
    )
    reasons = F.coalesce(F.transform("failures", lambda x: x["error"]), F.array().cast("array<string>"))
    return asked.join(tries, ["request_id", "repeat"], "left").select(
        "request_id",
        "repeat",
        "dataset",
        "k",
        status.alias("status"),
        reasons.alias("reasons"),
        *(F.col(f"last.{c}").alias(c) for c in OUTCOME if c != "error"),
    )
