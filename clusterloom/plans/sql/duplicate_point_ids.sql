-- Ids holding two or more different vectors (by value) within a dataset.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), v AS (
    SELECT dataset, point_id, list_transform(features, lambda x: x + 0.0) AS value FROM p
)
SELECT dataset, point_id, count(DISTINCT value) AS vectors, min(value) AS smallest
FROM v GROUP BY dataset, point_id HAVING count(DISTINCT value) > 1
