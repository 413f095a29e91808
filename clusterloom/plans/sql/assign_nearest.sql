-- The first accepted seed file of blobs_d8_main (by path) against that dataset's usable points: each point with its nearest centroid (ties to the lowest id) and the distance.
WITH d AS (
    SELECT path, line_no, min(line) AS line FROM centroid_lines GROUP BY path, line_no
), p AS (
    SELECT path, line_no, line,
           NULLIF(regexp_extract(path, '^seeds/([^/]+)/k([0-9]+)_v[^/]*\.txt$', 1), '') AS dataset,
           TRY_CAST(NULLIF(regexp_extract(path, '^seeds/([^/]+)/k([0-9]+)_v[^/]*\.txt$', 2), '') AS INTEGER) AS k,
           regexp_full_match(line, '[ \t\r]*') AS blank,
           string_split(regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), ';') AS parts
    FROM d
), q AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(dataset, '_d([0-9]+)', 1), '') AS INTEGER) AS width,
           regexp_replace(parts[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS cid_tok,
           list_transform(string_split(parts[2], ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS nums
    FROM p
), g AS (
    SELECT *, TRY_CAST(cid_tok AS INTEGER) AS cid,
           coalesce(NOT blank AND len(parts) = 2 AND regexp_full_match(cid_tok, '[+-]?[0-9]+')
               AND TRY_CAST(cid_tok AS INTEGER) IS NOT NULL
               AND list_bool_and(list_transform(nums, lambda t:
                     regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)))
               AND len(nums) = width, false) AS good
    FROM q
), slots AS (
    SELECT path, count(*) AS present, count(*) FILTER (WHERE n > 1) AS repeated
    FROM (SELECT path, cid, count(*) AS n FROM g WHERE good AND cid >= 0 AND cid < k GROUP BY path, cid)
    GROUP BY path
), files AS (
    SELECT path, any_value(k) AS k, any_value(width) AS d,
           count(*) FILTER (WHERE NOT blank) AS lines,
           count(*) FILTER (WHERE good) AS good,
           count(*) FILTER (WHERE good AND NOT (cid >= 0 AND cid < k)) AS out_of_range
    FROM g GROUP BY path
), report AS (
SELECT f.path, f.k, f.d, f.lines, f.good,
       coalesce(s.present, 0) AS present, coalesce(s.repeated, 0) AS repeated,
       f.k - coalesce(s.present, 0) AS missing, f.out_of_range,
       coalesce(f.k IS NOT NULL AND f.lines = f.good AND coalesce(s.repeated, 0) = 0
                AND f.k - coalesce(s.present, 0) = 0 AND f.out_of_range = 0, false) AS accepted
FROM files f LEFT JOIN slots s USING (path)
), chosen AS (
    SELECT min(path) AS path FROM report WHERE accepted AND path LIKE 'seeds/blobs_d8_main/%'
), cents AS (
    SELECT g.cid AS cluster_id, list_transform(g.nums, lambda t: TRY_CAST(t AS DOUBLE)) AS centroid
    FROM g JOIN chosen USING (path) WHERE g.good
), pts AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE dataset = 'blobs_d8_main' AND features IS NOT NULL AND len(features) = 8
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), pairs AS (
    SELECT pts.point_id, pts.features, pts.recorded_at, c.cluster_id, c.centroid,
           list_sum(list_transform(range(1, 9), lambda i: (pts.features[i] - c.centroid[i]) * (pts.features[i] - c.centroid[i]))) AS d2
    FROM pts CROSS JOIN cents c
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_id, features, recorded_at ORDER BY d2, cluster_id) AS r FROM pairs
), labelled AS (
    SELECT * FROM ranked WHERE r = 1
)
SELECT point_id, features, cluster_id, sqrt(d2) AS distance FROM labelled
