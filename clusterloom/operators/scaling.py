"""Scaling of each dataset's coordinates to mean 0 and standard deviation 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coordinate_scales(points: DataFrame) -> DataFrame:
    """Per dataset the mean and population standard deviation of each coordinate, as arrays.

    The deviation of a coordinate with one value only is exactly 0.
    """
    each = points.select("dataset", F.posexplode("features").alias("at", "x"))
    moments = each.groupBy("dataset", "at").agg(
        F.avg("x").alias("mean"),
        F.when(F.min("x") == F.max("x"), 0.0).otherwise(F.stddev_pop("x")).alias("deviation"),
    )
    # One entry for each coordinate, so a list is as long as a vector is wide.
    scales = moments.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("at", "mean", "deviation"))).alias("s"))
    return scales.select(
        "dataset", F.transform("s", lambda x: x["mean"]).alias("means"), F.transform("s", lambda x: x["deviation"]).alias("deviations")
    )


def scale_points(points: DataFrame, scales: DataFrame) -> DataFrame:
    """``points`` with ``scaled``: each coordinate less its mean, divided by its deviation; 0 where that is 0."""

    def scaled(x, i):
        deviation = F.get("deviations", i)
        return F.when(deviation == 0, 0.0).otherwise((x - F.get("means", i)) / deviation)

    return points.join(scales, "dataset").withColumn("scaled", F.transform("features", scaled)).drop("means", "deviations")
