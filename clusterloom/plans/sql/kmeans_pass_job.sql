-- One pass on the large uniform file: valid lines with at least 7 numbers, labelled by the
-- first accepted seed file of width 7; per slot with points, the mean and the count.
WITH d AS (
    SELECT path, line_no, min(line) AS line FROM point_lines WHERE path = 'landing/uniform/u_d7_large.csv' GROUP BY path, line_no
), t AS (
    SELECT path, line_no, regexp_full_match(line, '[ \t\r]*') AS blank,
           list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS toks
    FROM d
), v AS (
    SELECT path, line_no, TRY_CAST(toks[1] AS BIGINT) AS point_id,
           list_transform(toks[2:8], lambda t: TRY_CAST(t AS DOUBLE)) AS features
    FROM t
    WHERE NOT blank AND regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
      AND len(toks) - 1 >= 7
      AND list_bool_and(list_transform(toks[2:], lambda t:
            regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)))
),
sd AS (
    SELECT path, line_no, min(line) AS line FROM centroid_lines GROUP BY path, line_no
), p AS (
    SELECT path, line_no, line,
           NULLIF(regexp_extract(path, '^seeds/([^/]+)/k([0-9]+)_v[^/]*\.txt$', 1), '') AS dataset,
           TRY_CAST(NULLIF(regexp_extract(path, '^seeds/([^/]+)/k([0-9]+)_v[^/]*\.txt$', 2), '') AS INTEGER) AS k,
           regexp_full_match(line, '[ \t\r]*') AS blank,
           string_split(regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), ';') AS parts
    FROM sd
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
    SELECT min(path) AS path FROM report WHERE accepted AND d = 7
), cents AS (
    SELECT g.cid AS cluster_id, list_transform(g.nums, lambda t: TRY_CAST(t AS DOUBLE)) AS centroid
    FROM g JOIN chosen USING (path) WHERE g.good
), ranked AS (
    SELECT v.line_no, v.features, c.cluster_id,
           row_number() OVER (PARTITION BY v.line_no ORDER BY
               list_sum(list_transform(range(1, 8), lambda i: (v.features[i] - c.centroid[i]) * (v.features[i] - c.centroid[i]))), c.cluster_id) AS r
    FROM v CROSS JOIN cents c
)
SELECT cluster_id, list(m ORDER BY j) AS centroid, any_value(n) AS n FROM (
    SELECT cluster_id, j, avg(features[j]) AS m, count(*) AS n FROM ranked, range(1, 8) t(j) WHERE r = 1 GROUP BY cluster_id, j
) GROUP BY cluster_id
