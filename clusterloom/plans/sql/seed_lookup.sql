-- For every id-seeded request, the vector of each listed seed id (smallest if shared, null if none).
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id,
           lower(regexp_replace(dataset, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS dataset,
           lower(regexp_replace(init, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS init, seed_ids
    FROM fit_requests ORDER BY request_id
), w AS (
    SELECT request_id, dataset, unnest(seed_ids) AS point_id, generate_subscripts(seed_ids, 1) - 1 AS cluster_id
    FROM r WHERE init = 'ids' AND seed_ids IS NOT NULL
), p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), v AS (
    SELECT dataset, point_id, min(features) AS centroid FROM p GROUP BY dataset, point_id
)
SELECT w.request_id, CAST(w.cluster_id AS INTEGER) AS cluster_id, w.point_id, v.centroid
FROM w LEFT JOIN v USING (dataset, point_id)
