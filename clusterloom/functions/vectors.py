"""Vector arithmetic as Column expressions over ``array<double>`` columns.

All of these are higher-order SQL functions evaluated inside the JVM, so a
distance over a whole table never leaves the executors' row pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def width_of(name) -> Column:
    """The intended vector width encoded in a name: the number after ``_d``."""
    digits = F.regexp_extract(_col(name), r"_d([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def finite_vector(v, width=None) -> Column:
    """True when ``v`` is non-null, all elements non-null and finite, and of ``width`` if given."""
    v = _col(v)
    ok = v.isNotNull() & F.forall(v, is_finite)
    if width is not None:
        ok = ok & (F.size(v) == _col(width) if not isinstance(width, int) else F.size(v) == F.lit(width))
    return F.coalesce(ok, F.lit(False))


def without_negative_zero(v) -> Column:
    """Maps -0.0 to 0.0 so that vectors compare and hash by numeric value."""
    return F.transform(_col(v), lambda x: x + F.lit(0.0))


def squared_distance(a, b) -> Column:
    """Sum over coordinates of (a_i - b_i)^2."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def euclidean(a, b) -> Column:
    """Euclidean distance sqrt(sum (a_i - b_i)^2)."""
    return F.sqrt(squared_distance(a, b))


def dot(a, b) -> Column:
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def power_sum(v, p: int) -> Column:
    """|x1^p + ... + xd^p|: the absolute value is taken outside the sum."""
    powered = F.transform(_col(v), lambda x: F.pow(x, F.lit(float(p))))
    return F.abs(F.aggregate(powered, F.lit(0.0), lambda acc, x: acc + x))


def power_norm(v, p: int = 2) -> Column:
    """The service's power norm |sum x_i^p|^(1/p); the Lp norm only for even p or one sign."""
    return F.pow(power_sum(v, p), F.lit(1.0 / p))


def expanded_distance(a, b, p: int = 2) -> Column:
    """|N(a) + N(b) - 2 a.b|^(1/p) with N(v) = |sum v_i^p|; Euclidean for p = 2."""
    inner = power_sum(a, p) + power_sum(b, p) - F.lit(2.0) * dot(a, b)
    return F.pow(F.abs(inner), F.lit(1.0 / p))


def nearest(features, centroids) -> Column:
    """The closest entry of ``centroids`` (array<struct<cluster_id, centroid>>).

    Returns struct<d2 double, cluster_id int>.  Entries compare by squared
    distance first and cluster id second, so an exact tie goes to the lowest id.
    """
    f = _col(features)
    scored = F.transform(
        _col(centroids),
        lambda c: F.struct(squared_distance(f, c["centroid"]).alias("d2"), c["cluster_id"].alias("cluster_id")),
    )
    return F.array_min(scored)


def ranked_centroids(features, centroids) -> Column:
    """All entries of ``centroids`` as struct<d2, cluster_id>, nearest first, ties by id."""
    f = _col(features)
    scored = F.transform(
        _col(centroids),
        lambda c: F.struct(squared_distance(f, c["centroid"]).alias("d2"), c["cluster_id"].alias("cluster_id")),
    )
    return F.array_sort(scored)


def element_sums(features, width: int) -> list[Column]:
    """Per-coordinate sum aggregates for vectors up to ``width`` long (short ones add nothing)."""
    f = _col(features)
    return [F.sum(F.get(f, i)) for i in range(width)]
