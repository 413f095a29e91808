"""Typed points: which rows can be clustered, and profiles of the point table.

The point table has columns ``dataset, point_id, features, recorded_at``.  A
dataset's intended width is encoded in its name (``blobs_d8_main`` is 8 wide).
A row is a *point* when its vector is non-null, of that width, and all its
elements are non-null and finite; exact copies of a row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.functions.vectors import finite_vector, is_finite, width_of, without_negative_zero

POINT_COLUMNS = ["dataset", "point_id", "features", "recorded_at"]


def with_width(points: DataFrame) -> DataFrame:
    return points.withColumn("width", width_of("dataset"))


def usable_points(points: DataFrame) -> DataFrame:
    """Distinct rows whose vector is usable for clustering; adds ``width``.

    The filter runs before the de-duplication so that only usable rows are
    shuffled; the shuffle is keyed by the whole row, so a dataset holding most
    of the rows still spreads over all tasks.
    """
    return (
        with_width(points.select(*POINT_COLUMNS))
        .where(finite_vector("features", "width"))
        .distinct()
    )


def rejection_reason() -> F.Column:
    """First reason a row cannot be clustered, or null when it can."""
    v = F.col("features")
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != F.col("width"), F.lit("length"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: ~is_finite(x)), F.lit("not_finite"))
    )


def check_dimensions(points: DataFrame) -> DataFrame:
    """Rows that cannot be clustered, once per distinct row, with the first reason."""
    return (
        with_width(points.select(*POINT_COLUMNS))
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("dataset", "point_id", "features", "reason", "recorded_at")
        .distinct()
        .select("dataset", "point_id", "features", "reason")
    )


def filter_row_prefix(points: DataFrame, rows: int) -> DataFrame:
    """Keeps rows with ``point_id <= rows - 1``: an id test, not a row limit."""
    return points.where(F.col("point_id") <= F.lit(rows - 1))


def first_dims(points: DataFrame, d: int, features: str = "features") -> DataFrame:
    """Keeps the first ``d`` coordinates; a shorter vector stops the job."""
    v = F.col(features)
    guarded = F.when(F.size(v) >= d, F.slice(v, 1, d)).otherwise(
        F.raise_error(F.concat(F.lit(f"vector shorter than {d} coordinates: "), F.to_json(v)))
    )
    return points.withColumn(features, guarded)


def project_dimensions(points: DataFrame, d: int = 2) -> DataFrame:
    """First ``d`` coordinates of every point; fails if any dataset with points is narrower than ``d``."""
    usable = usable_points(points)
    narrow = usable.where(F.col("width") < d).select("dataset").limit(1).collect()
    if narrow:
        raise ValueError(f"dataset {narrow[0]['dataset']} is narrower than {d} coordinates")
    return first_dims(usable, d).select("dataset", "point_id", "features")


def dataset_profile(points: DataFrame) -> DataFrame:
    """Per dataset: row counts, copies, usable points, rejects by reason, id range and holes."""
    base = with_width(points.select(*POINT_COLUMNS))
    rows = base.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    distinct = base.distinct().withColumn("reason", rejection_reason())
    by_reason = distinct.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("reason").isNull()).alias("points"),
        F.count_if(F.col("reason") == "null").alias("null_vectors"),
        F.count_if(F.col("reason") == "length").alias("bad_length"),
        F.count_if(F.col("reason") == "null_element").alias("null_elements"),
        F.count_if(F.col("reason") == "not_finite").alias("not_finite"),
    )
    ids = (
        distinct.where(F.col("reason").isNull())
        .select("dataset", "point_id")
        .distinct()
        .groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("distinct_ids"),
            F.min("point_id").alias("min_id"),
            F.max("point_id").alias("max_id"),
            F.count_if(F.col("point_id") >= 0).alias("non_negative_ids"),
        )
    )
    holes = F.when(F.col("max_id").isNull() | (F.col("max_id") < 0), F.lit(0)).otherwise(
        F.col("max_id") + 1 - F.col("non_negative_ids")
    )
    return (
        rows.join(by_reason, "dataset", "left")
        .join(ids, "dataset", "left")
        .select(
            "dataset",
            "rows",
            "distinct_rows",
            "points",
            "null_vectors",
            "bad_length",
            "null_elements",
            "not_finite",
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
            "min_id",
            "max_id",
            holes.cast("bigint").alias("holes"),
        )
    )


def duplicate_point_ids(points: DataFrame) -> DataFrame:
    """Ids that carry two or more different vectors (by value) within a dataset."""
    usable = usable_points(points).withColumn("value", without_negative_zero("features"))
    return (
        usable.groupBy("dataset", "point_id")
        .agg(F.count_distinct("value").alias("vectors"), F.min("value").alias("smallest"))
        .where(F.col("vectors") > 1)
    )


def vector_equals(points: DataFrame) -> DataFrame:
    """Each point with the smallest id and the number of points holding an equal vector.

    Groups are keyed by the vector value.  A vector copied onto a large share of
    a dataset makes one hot key; the join back to every point is a plain
    equi-join, which adaptive execution splits when one key dominates.
    """
    usable = usable_points(points).withColumn("value", without_negative_zero("features"))
    groups = usable.groupBy("dataset", "value").agg(
        F.min("point_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    return usable.join(groups, ["dataset", "value"]).select("dataset", "point_id", "features", "first_id", "copies")


def vector_norms(points: DataFrame, norm) -> DataFrame:
    usable = usable_points(points)
    return usable.select("dataset", "point_id", "features", norm(F.col("features")).alias("norm"))


def upsert_points(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merges deliveries into a table keyed by (dataset, point_id); the latest recorded row wins.

    Among rows recorded at the same time the one whose vector sorts first wins
    (null vector first, then element by element).  The result depends only on
    the set of rows, so re-running or reordering deliveries changes nothing.
    The merge is a keyed min-aggregate, combined map-side before the shuffle.
    """
    rows = deliveries.select(*POINT_COLUMNS)
    if current is not None:
        rows = current.select(*POINT_COLUMNS).unionByName(rows)
    pick = F.min(
        F.struct(
            (-F.unix_micros("recorded_at")).alias("newest_first"),
            F.col("features").isNotNull().alias("has_vector"),
            F.col("features").alias("features"),
            F.col("recorded_at").alias("recorded_at"),
        )
    ).alias("pick")
    return rows.groupBy("dataset", "point_id").agg(pick).select(
        "dataset", "point_id", "pick.features", "pick.recorded_at"
    )

