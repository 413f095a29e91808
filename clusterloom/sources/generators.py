"""Synthetic point tables for benchmarks: ``n`` points of ``d`` uniform integer coordinates.

Coordinate ``j`` of point ``id`` is the first 32 bits of the md5 digest of
``'<seed>:<id>:<j>'`` modulo ``high``, so a table is the same on any
partitioning and in any engine that can compute md5.  ``spark.range`` spreads
the ids over ``partitions`` tasks; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_points(spark: SparkSession, n: int, d: int, high: int = 500_000, seed: int = 0,
                    dataset: str | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` points with ids ``0..n-1`` and ``d`` coordinates uniform over the integers in ``[0, high)``."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    def coordinate(j):
        text = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), j.cast("string"))
        bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
        return F.pmod(bits, F.lit(high)).cast("double")

    features = F.transform(F.sequence(F.lit(0), F.lit(d - 1)), coordinate)
    name = dataset or f"uniform_d{d}_generated"
    return ids.select(F.lit(name).alias("dataset"), F.col("id").alias("point_id"), features.alias("features"))
