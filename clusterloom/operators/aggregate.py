"""Cluster aggregates: element-wise sums and counts as mergeable partial state, and means.

Partial state per cluster is ``(sums, n)``.  Adding two states of the same
cluster gives the state of the union, so partials computed per day, per file
or per task merge into the exact weighted mean ``total sums / total n`` -- not
a mean of means.  Spark runs each of these as a partial aggregate on the map
side followed by a final one after a shuffle of at most one row per cluster
and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def partial_sums(labelled: DataFrame, width: int, by: Sequence[str] = (), features: str = "features") -> DataFrame:
    """Per (``by``..., cluster_id): element-wise ``sums`` and count ``n``."""
    sums = F.array(*[F.sum(F.get(F.col(features), i)) for i in range(width)]).alias("sums")
    return labelled.groupBy(*by, "cluster_id").agg(sums, F.count(F.lit(1)).alias("n"))


def merge_partials(partials: DataFrame, width: int, by: Sequence[str] = ()) -> DataFrame:
    """Merges partial states: per (``by``..., cluster_id) the summed ``sums`` and ``n``."""
    sums = F.array(*[F.sum(F.get(F.col("sums"), i)) for i in range(width)]).alias("sums")
    return partials.groupBy(*by, "cluster_id").agg(sums, F.sum("n").alias("n"))


def centroid_of(state: DataFrame) -> DataFrame:
    """The weighted mean ``sums / n`` of each merged state."""
    return state.withColumn("centroid", F.transform("sums", lambda s: s / F.col("n")))


def cluster_means(labelled: DataFrame, width: int, by: Sequence[str] = (), features: str = "features") -> DataFrame:
    """Element-wise mean and count of each non-empty cluster."""
    means = F.array(*[F.avg(F.get(F.col(features), i)) for i in range(width)]).alias("centroid")
    return labelled.groupBy(*by, "cluster_id").agg(means, F.count(F.lit(1)).alias("n"))
