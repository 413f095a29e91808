"""The text formats the service writes, and readers that parse them back.

* points:       ``id,x1,...,xd``               (no header)
* keyed:        ``cid;<TAB>x1, x2, ...``         (read back by the seed-file reader)
* list:         ``[x1, x2, ...]``              (line ``i`` holds cluster ``i``)
* assignments:  ``(cid, [x1, x2, ...])``

Numbers are printed with Spark's shortest round-trip form, so reading them
back as doubles gives the same values (``1.0E7`` and ``10000000.0`` both
parse).  Writes run in parallel: small groups get one file each, and large ones
are split into files of about equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterloom.functions import text as T


def numbers(v, sep: str = ", ") -> Column:
    c = F.col(v) if isinstance(v, str) else v
    return F.array_join(F.transform(c, lambda x: x.cast("string")), sep)


def point_line(id_col: str = "point_id", features: str = "features") -> Column:
    return F.concat_ws(",", F.col(id_col).cast("string"), numbers(features, ","))


def keyed_line(cid: str = "cluster_id", centroid: str = "centroid") -> Column:
    return F.concat(F.col(cid).cast("string"), F.lit(";\t"), numbers(centroid))


def list_line(centroid: str = "centroid") -> Column:
    return F.concat(F.lit("["), numbers(centroid), F.lit("]"))


def assignment_line(cid: str = "cluster_id", features: str = "features") -> Column:
    return F.concat(F.lit("("), F.col(cid).cast("string"), F.lit(", ["), numbers(features), F.lit("])"))


def write_lines(df: DataFrame, line: Column, path: str, group: str | None = None, order: list[str] | None = None) -> None:
    """Writes one text line per row; with ``group``, one folder (and one file) per group value."""
    out = df.select(*( [group] if group else []), *(order or []), line.alias("value"))
    if group:
        out = out.repartition(group)
        out = out.sortWithinPartitions(group, *(order or []))
        out.drop(*(order or [])).write.mode("errorifexists").partitionBy(group).text(path)
    else:
        out.drop(*(order or [])).write.mode("errorifexists").text(path)


def write_split_lines(df: DataFrame, line: Column, path: str, group: str, order: list[str]) -> None:
    """Writes one text line per row into one folder per group value, large groups as several files in ``order``.

    Rows are dealt out in ranges of ``group`` and ``order``, so each task holds
    neighbouring groups or a piece of a large one.  There are at most as many
    files as tasks and groups together, and Spark fits the tasks to the size of
    the data.
    """
    ranged = df.select(group, *order, line.alias("value")).repartitionByRange(group, *order)
    ranged.sortWithinPartitions(group, *order).select(group, "value").write.mode("errorifexists").partitionBy(group).text(path)


def parse_numbers(s: Column, sep: str = ",") -> Column:
    return T.as_doubles(T.tokens(s, sep))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``id,x1,...`` lines (with any partition folders as columns)."""
    lines = spark.read.text(path)
    toks = T.tokens("value", ",")
    return lines.select(
        "*", F.get(toks, 0).try_cast("bigint").alias("point_id"),
        T.as_doubles(F.slice(toks, 2, F.size(toks) - 1)).alias("features"),
    ).drop("value")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    parts = F.split(T.strip_ascii_ws(F.col("value")), ";", -1)
    return lines.select(
        "*", T.strip_pad(F.get(parts, 0)).try_cast("int").alias("cluster_id"),
        parse_numbers(F.get(parts, 1)).alias("centroid"),
    ).drop("value")


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads list files whole, so each line keeps its position (the cluster id)."""
    files = spark.read.text(path, wholetext=True)
    lines = F.filter(F.split(F.col("value"), "\n", -1), lambda x: F.length(x) > 0)
    exploded = files.select("*", F.posexplode(lines).alias("position", "line")).drop("value")
    body = F.regexp_extract("line", r"^\[(.*)\]$", 1)
    return exploded.select("*", parse_numbers(body).alias("centroid")).drop("line").withColumn(
        "position", F.col("position").cast("int")
    )


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    m = r"^\(([+-]?[0-9]+), \[(.*)\]\)$"
    return lines.select(
        F.regexp_extract("value", m, 1).try_cast("int").alias("cluster_id"),
        parse_numbers(F.regexp_extract("value", m, 2)).alias("features"),
    )
