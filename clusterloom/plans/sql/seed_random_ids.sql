-- Per dataset, min(7, R) ids from [0, R) with the smallest md5 of '42:<id>' (R one above the largest id),
-- each with its smallest usable vector, or null when no point has the id.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), r AS (
    SELECT dataset, max(point_id) FILTER (WHERE point_id >= 0) + 1 AS bound FROM p GROUP BY dataset
), ids AS (
    SELECT dataset, unnest(range(0, bound)) AS point_id FROM r WHERE bound IS NOT NULL
), drawn AS (
    SELECT dataset, point_id, row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || point_id)) AS rn FROM ids
), v AS (
    SELECT dataset, point_id, min(features) AS centroid FROM p GROUP BY dataset, point_id
)
SELECT d.dataset, CAST(d.rn - 1 AS INTEGER) AS cluster_id, d.point_id, v.centroid
FROM drawn d LEFT JOIN v USING (dataset, point_id) WHERE d.rn <= 7
