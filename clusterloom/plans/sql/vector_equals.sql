-- Every usable point with the smallest id and the count of points holding an equal vector.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), v AS (
    SELECT *, list_transform(features, lambda x: x + 0.0) AS value FROM p
)
SELECT dataset, point_id, features,
       min(point_id) OVER (PARTITION BY dataset, value) AS first_id,
       count(*) OVER (PARTITION BY dataset, value) AS copies
FROM v
