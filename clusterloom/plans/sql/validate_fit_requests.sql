-- Every submitted request (copies once) with its normalized dataset and mode, whether it can run, and the sorted
-- reasons it cannot.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, k, max_rows, dims, threshold, seed_ids, seed_file,
           lower(regexp_replace(dataset, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS dataset,
           lower(regexp_replace(init, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS init
    FROM fit_requests ORDER BY request_id
), names AS (
    SELECT DISTINCT dataset FROM point_vectors
), p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), available AS (
    SELECT r.request_id, count(p.point_id) AS n
    FROM r LEFT JOIN p ON p.dataset = r.dataset AND (r.max_rows IS NULL OR p.point_id < r.max_rows)
    GROUP BY r.request_id
), unknown AS (
    SELECT w.request_id, count(*) FILTER (WHERE k.point_id IS NULL) AS n
    FROM (SELECT request_id, dataset, unnest(seed_ids) AS point_id FROM r WHERE init = 'ids' AND seed_ids IS NOT NULL) w
    LEFT JOIN (SELECT DISTINCT dataset, point_id FROM p) k USING (dataset, point_id)
    GROUP BY w.request_id
), files AS (
    SELECT DISTINCT path FROM centroid_lines
), c AS (
    SELECT r.*, TRY_CAST(NULLIF(regexp_extract(r.dataset, '_d([0-9]+)', 1), '') AS INTEGER) AS width,
           names.dataset IS NOT NULL AS known, coalesce(a.n, 0) AS points, coalesce(u.n, 0) AS unknown_ids,
           files.path IS NOT NULL AS has_file
    FROM r LEFT JOIN names USING (dataset) LEFT JOIN available a USING (request_id)
    LEFT JOIN unknown u USING (request_id) LEFT JOIN files ON files.path = r.seed_file
), reasons AS (
    SELECT request_id, dataset, init, list_sort(list_filter([
        CASE WHEN NOT known THEN 'no_dataset' END,
        CASE WHEN k < 1 OR k > points THEN 'bad_k' END,
        CASE WHEN threshold < 0 THEN 'bad_threshold' END,
        CASE WHEN dims IS NOT NULL AND (dims < 1 OR width IS NULL OR dims > width) THEN 'bad_dims' END,
        CASE WHEN init NOT IN ('ids', 'sample', 'file') THEN 'bad_init' END,
        CASE WHEN init = 'ids' AND (seed_ids IS NULL OR len(seed_ids) <> k
                                    OR len(list_distinct(seed_ids)) <> len(seed_ids) OR unknown_ids > 0) THEN 'bad_seed_ids' END,
        CASE WHEN init = 'file' AND NOT has_file THEN 'no_seed_file' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM c
)
SELECT request_id, dataset, init, len(reasons) = 0 AS valid, reasons FROM reasons
