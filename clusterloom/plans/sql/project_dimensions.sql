-- The first two coordinates of every usable point.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
)
SELECT dataset, point_id, features[1:2] AS features FROM p
