"""Results on groups brought back to their rows, whatever the size of a group.

A join on the group's key alone would bring all rows of a group to one task.
Here every row also has a part, by a hash; the group's result is sent to each
part that the group has, and the join is on key and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a group; each is one bit of a bigint.
PARTS = 60


def part_of(*columns: str) -> Column:
    """The part of a row, by the hash of ``columns``, which should differ within a group."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


def part_bit(part: str) -> Column:
    """The bit of a part; ``bit_or`` of these tells which parts a group has."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(part))


def each_part(bits: str) -> Column:
    """A row for each part in ``bits``."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit(F.col(bits), p) == 1))


def with_group(rows: DataFrame, keys: list[str], spread_by: list[str], results: dict[str, Column], only: str = "true") -> DataFrame:
    """``rows`` with ``results``, aggregates over all rows that share ``keys``.

    Rows of groups for which ``only`` is false, and rows with a null key, are
    left out.  ``spread_by`` names the columns that differ within a group.
    """
    parted = rows.withColumn("_part", part_of(*spread_by))
    groups = parted.groupBy(*keys).agg(F.bit_or(part_bit("_part")).alias("_parts"), *(c.alias(n) for n, c in results.items()))
    groups = groups.where(only).withColumn("_part", each_part("_parts")).drop("_parts")
    return parted.join(groups, [*keys, "_part"]).drop("_part")
