-- Per dataset, the first min(7, points) usable points by md5 of '42:<point_id>', ties by vector.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), r AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || point_id), features) AS rn FROM p
)
SELECT dataset, CAST(rn - 1 AS INTEGER) AS cluster_id, point_id, features AS centroid FROM r WHERE rn <= 7
