-- Each dataset's usable points ranked by Euclidean norm, then id, then vector.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), n AS (
    SELECT *, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM p
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY norm, point_id, features) AS rank,
       point_id, features, norm
FROM n
