"""Queries whose answers are approximate or random, checked by the laws their results must keep."""

import math
import os

import duckdb
import numpy as np

from clusterloom.plans import  point_queries

USABLE = """
SELECT DISTINCT dataset, point_id, list_transform(features, lambda x: x + 0.0) AS value, recorded_at
FROM read_parquet('{path}')
WHERE features IS NOT NULL
  AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
"""


def test_approx_distinct_vectors_within_five_percent(spark, sf001):
    exact = dict(duckdb.sql(
        f"SELECT dataset, count(DISTINCT value) FROM ({USABLE.format(path=os.path.join(sf001, 'point_vectors.parquet'))}) GROUP BY dataset"
    ).fetchall())
    points = dict(duckdb.sql(
        f"SELECT dataset, count(*) FROM ({USABLE.format(path=os.path.join(sf001, 'point_vectors.parquet'))}) GROUP BY dataset"
    ).fetchall())
    rows = point_queries.approx_distinct_vectors(spark, sf001).collect()
    assert {r["dataset"] for r in rows} == set(exact)
    for r in rows:
        assert r["points"] == points[r["dataset"]]
        if r["points"] < 1000:
            assert r["distinct_vectors"] == exact[r["dataset"]]
        else:
            assert abs(r["distinct_vectors"] - exact[r["dataset"]]) <= 0.05 * exact[r["dataset"]]
