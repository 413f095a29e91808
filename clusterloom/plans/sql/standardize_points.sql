-- Every usable point with its coordinates scaled to mean 0 and standard deviation 1 within its dataset.
WITH p AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
        WHERE features IS NOT NULL
          AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
          AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
    )
), c AS (
    SELECT id, dataset, point_id, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM p
), m AS (
    SELECT dataset, j, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation FROM c GROUP BY dataset, j
)
SELECT c.dataset, c.point_id, list(CASE WHEN deviation = 0 THEN 0 ELSE (x - mean) / deviation END ORDER BY j) AS scaled
FROM c JOIN m USING (dataset, j) GROUP BY c.id, c.dataset, c.point_id
