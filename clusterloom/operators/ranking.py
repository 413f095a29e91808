"""Ranking inside groups without sorting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task; when one dataset holds a third of all rows that task holds a third of the
table.  The helpers here avoid that:

* :func:`running_sum` and :func:`rank_within` sort globally, so range
  partitioning splits a large group across many tasks.  Each task then adds up
  its own rows.  Only the group that a task begins with can have earlier rows,
  so one number per task, sent to all of them, makes the sums whole.
* :func:`smallest_k` keeps, per group, the ``k`` rows that sort first.  Every
  task keeps the ``k`` first of each group it holds, and only those are shuffled
  and ranked: one scan, no join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterloom.session import materialize

_BLOCK_BITS = 33
_LIMIT_IN_TASKS = 1000
_PARTS = 64


def _sums_before(sorted_rows: DataFrame) -> dict[int, int]:
    """For each block of rows sorted by ``_group`` the sum over the earlier blocks' rows of the group it begins with."""
    block = F.shiftright("_row", _BLOCK_BITS).alias("block")
    groups = sorted_rows.groupBy(block, "_group").agg(F.sum("_weight").alias("sum"), F.min("_row").alias("at"))
    blocks = groups.groupBy("block").agg(
        F.min_by("_group", "at").alias("first"), F.max_by("_group", "at").alias("last"), F.max_by("sum", "at").alias("sum")
    )
    before, last, carried = {}, None, 0
    for row in sorted(blocks.collect()):
        before[row["block"]] = carried if row["first"] == last else 0
        carried = row["sum"] + (before[row["block"]] if row["first"] == row["last"] else 0)
        last = row["last"]
    return before


def running_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], weight: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of the whole number ``weight`` over the group's rows up to this one in ``order_cols`` order.

    Rows equal in every order column come in any order.  The rows are shuffled
    once, by the sort.
    """
    # Neighbouring groups are told apart by a hash of 64 bits.
    marked = df.withColumns({"_group": F.xxhash64(*group_cols), "_weight": weight.cast("bigint")})
    ordered = materialize(marked.orderBy(*group_cols, *order_cols).withColumn("_row", F.monotonically_increasing_id()))
    before = df.sparkSession.sparkContext.broadcast(_sums_before(ordered))
    kept = [c for c in df.columns if c != name]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, 0
        for batch in batches:
            if not len(batch):
                continue
            group, weights = (batch.column(c).to_numpy() for c in ("_group", "_weight"))
            if last is None:
                last, carried = group[0], before.value[batch.column("_row")[0].as_py() >> _BLOCK_BITS]
            fresh = np.concatenate([[group[0] != last], group[1:] != group[:-1]])
            total = np.cumsum(weights)
            starts = np.flatnonzero(fresh)
            # What the running total held before each row's group began, less what earlier batches hold of the group.
            held = np.concatenate([[-carried], (total - weights)[starts]])
            sums = total - held[np.cumsum(fresh)]
            last, carried = group[-1], int(sums[-1])
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(sums)], names=[*kept, name])

    return ordered.mapInArrow(add_up, df.select(*kept).withColumn(name, F.lit(None).cast("bigint")).schema)


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank_col``: the row's position within its group in ``order_cols`` order.

    Rows equal in every order column get distinct consecutive ranks.
    """
    return running_sum(df, group_cols, order_cols, F.lit(1), rank_col)


def smallest_k(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int | Column,
    digest_col: str,
    tiebreak_cols: Sequence[Column | str] = (),
    rank_col: str = "rank",
    most: int | None = None,
) -> DataFrame:
    """Per group, the ``k`` rows with the smallest ``digest_col``, then ``tiebreak_cols``.

    ``k`` may be a number or a column of ``df`` constant within a group; ``most``
    is then the largest ``k`` (found by a scan of that column if not given).
    Adds a 1-based ``rank_col``.
    """
    group_cols = list(group_cols)
    if isinstance(k, int):
        most = k
    elif most is None:
        most = df.agg(F.max(k)).first()[0] or 0
    order = [F.col(digest_col), *tiebreak_cols]
    if most >= _LIMIT_IN_TASKS:
        # Spark cuts groups down in the tasks for small ranks only; parts of a group do the same for larger ones.
        part = Window.partitionBy(*group_cols, F.pmod(F.xxhash64(digest_col), F.lit(_PARTS))).orderBy(*order)
        df = df.withColumn("_first", F.row_number().over(part)).where(F.col("_first") <= most).drop("_first")
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where((F.col(rank_col) <= most) & (F.col(rank_col) <= (F.lit(k) if isinstance(k, int) else k)))
