"""Connected components of a table of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.groups import with_group
from clusterloom.session import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per ``a`` the smallest ``b`` it is linked to, or itself if smaller."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with ``m``, as in :func:`_least_neighbour`; an id may have any number of neighbours."""
    return with_group(links, ["a"], ["b"], {"m": F.min("b")}).withColumn("m", F.least("a", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id of each linked id's component (``id``, ``component``).

    ``links`` has two id columns, ``a`` and ``b``, in any order; repeated links
    and links of an id to itself do no harm.  Ids without links to others are
    not returned.

    Two steps alternate until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows.  The links
    never grow in number, each id's neighbours are only ever reduced to their
    smallest, and the number of steps grows with the logarithm of the ids.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _with_least(larger).select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = smaller.unionByName(_least_neighbour(larger).select("a", F.col("m").alias("b")))
        links = materialize(smaller.where("a <> b").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
