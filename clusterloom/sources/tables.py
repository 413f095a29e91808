"""Keyed and append-only tables kept as folders of Parquet files.

A keyed table is rewritten as a whole on every merge, into a new numbered
version folder under its path; readers take the highest complete version.  A
merge therefore never reads and overwrites the same files, an interrupted
merge leaves the previous version intact, and earlier versions are never
deleted by the library.

An append-only table gains one new folder of files per append.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clusterloom.session import work_dir


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_success_marker(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _hadoop_fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next output under ``path``; it comes after all others, also those never finished."""
    numbers = [int(name[2:]) for name in list_children(spark, path) if name.startswith("v=") and name[2:].isdigit()]
    return os.path.join(path, f"v={max(numbers, default=-1) + 1}")


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the last finished output under ``path``, which replaces all earlier ones; None if there is none."""
    numbers = [int(name[2:]) for name in list_children(spark, path) if name.startswith("v=") and name[2:].isdigit()]
    for folder in (os.path.join(path, f"v={n}") for n in sorted(numbers, reverse=True)):
        if has_success_marker(spark, folder):
            return folder
    return None


class VersionedTable:
    """A table whose every write is a new version folder ``v=<n>`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        newest = newest_version(self.spark, self.path)
        return None if newest is None else self.spark.read.parquet(newest)

    def write(self, df: DataFrame) -> DataFrame:
        target = new_version(self.spark, self.path)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


class AppendTable:
    """An append-only Parquet table: each append adds files, earlier files stay as they are."""

    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame | None:
        if not list_children(self.spark, self.path):
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


def scratch_table_path(spark: SparkSession, name: str) -> str:
    from clusterloom.session import fresh_path

    work_dir(spark)
    return fresh_path(spark, name)
