"""Scale-safe ranking helpers agree with a brute-force ranking, including a group holding most rows."""

import hashlib

from pyspark.sql import functions as F

from clusterloom.operators.ranking import rank_within, running_sum


def skewed_rows():
    rows = [("hot", i, float((i * 37) % 101)) for i in range(3000)]
    rows += [("cold", i, float(i % 7)) for i in range(40)]
    rows += [("tiny", 0, 1.0)]
    return rows


def test_rank_within_matches_sorting(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, id bigint, v double").repartition(8)
    got = {(r["g"], r["id"]): r["rank"] for r in rank_within(df, ["g"], [F.col("v"), F.col("id")]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_running_sum_over_many_tasks(spark):
    rows = [(g, i, (i * 7) % 5 - 1) for g, n in ((None, 300), (float("nan"), 200), (0.0, 1), (2.5, 2000)) for i in range(n)]
    df = spark.createDataFrame(rows, "g double, i int, w int").repartition(7)
    got = {(str(r["g"]), r["i"]): r["s"] for r in running_sum(df, ["g"], ["i"], F.col("w"), "s").collect()}
    want, total = {}, {}
    for g, i, w in rows:
        total[str(g)] = want[str(g), i] = total.get(str(g), 0) + w
    assert got == want


def test_rank_within_shuffles_once_and_joins_nothing(spark):
    df = spark.createDataFrame(skewed_rows(), "g string, id bigint, v double")
    ranked = rank_within(df, ["g"], [F.col("v"), F.col("id")])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "MapInArrow" in plan
