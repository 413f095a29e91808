-- Both variants fitted from the first accepted seed file of blobs_d8_main: the id-seeded one (threshold 0, at most
-- 100 passes, empty clusters to the origin) and the relabelling one (no cap but 10,000 passes, empty clusters stay),
-- their centroids paired by rank in first-coordinate order, with the distance between them and both pass counts.
WITH RECURSIVE d AS (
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
    SELECT DISTINCT dataset AS src, point_id, features, recorded_at FROM point_vectors
    WHERE dataset = 'blobs_d8_main' AND features IS NOT NULL AND len(features) = 8
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), models AS (
    SELECT 'ids' AS key, 'blobs_d8_main' AS src, CAST(NULL AS BIGINT) AS max_rows, false AS relabel, 'origin' AS on_empty,
           0.0 AS threshold, 100 AS cap, (SELECT list(centroid ORDER BY cluster_id) FROM cents) AS cents
    UNION ALL
    SELECT 'relabel', 'blobs_d8_main', NULL, true, 'keep', 0.0, 10000, (SELECT list(centroid ORDER BY cluster_id) FROM cents)
), fit(key, src, max_rows, relabel, on_empty, threshold, cap, it, cents, done, converged, failed) AS (
    SELECT key, src, max_rows, relabel, on_empty, threshold, cap, 0, cents, cap <= 0, false, false FROM models
    UNION ALL
    SELECT key, src, max_rows, relabel, on_empty, threshold, cap, it + 1, moved,
           failed_now OR shift <= threshold OR it + 1 >= cap, NOT failed_now AND shift <= threshold, failed_now
    FROM (
        SELECT *, CASE WHEN relabel THEN
                      list_transform(list_sort(list_transform(range(1, len(nc) + 1), lambda j: {'a': nc[j][1], 'b': j})), lambda s: nc[s.b])
                  ELSE nc END AS moved,
               on_empty = 'error' AND filled < len(cents) AS failed_now
        FROM (
            SELECT f.key, f.src, f.max_rows, f.relabel, f.on_empty, f.threshold, f.cap, f.it, f.cents, p.nc, p.filled FROM fit f,
            LATERAL (
                SELECT list(coalesce(m.c, CASE WHEN f.on_empty = 'origin' THEN list_transform(f.cents[r.j], lambda x: 0.0)
                                             ELSE f.cents[r.j] END) ORDER BY r.j) AS nc,
                       count(m.lab) AS filled
                FROM range(1, len(f.cents) + 1) r(j) LEFT JOIN (
                    SELECT lab, list(v ORDER BY dim) AS c FROM (
                        SELECT lab, dim, list_sum(list(x[dim] ORDER BY point_id, x, recorded_at)) / count(*) AS v
                        FROM (
                            SELECT q.*, list_position(d2, list_min(d2)) AS lab FROM (
                                SELECT pts.point_id, pts.recorded_at, pts.features[1:len(f.cents[1])] AS x,
                                       list_transform(f.cents, lambda c: list_sum(list_transform(range(1, len(c) + 1),
                                       lambda i: (pts.features[i] - c[i]) * (pts.features[i] - c[i])))) AS d2
                                FROM pts WHERE pts.src = f.src AND (f.max_rows IS NULL OR pts.point_id < f.max_rows)
                            ) q
                        ) w, range(1, len(w.x) + 1) t(dim)
                        GROUP BY lab, dim
                    ) GROUP BY lab
                ) m ON m.lab = r.j
            ) p
            WHERE NOT f.done
        )
    ), LATERAL (
        SELECT max(sqrt(list_sum(list_transform(range(1, len(cents[j]) + 1), lambda i: (moved[j][i] - cents[j][i]) * (moved[j][i] - cents[j][i])))))
               AS shift
        FROM range(1, len(cents) + 1) q(j)
    )
), last AS (
    SELECT * FROM fit WHERE done
), ranked AS (
    SELECT key, it, converged, q.j - 1 AS cluster_id, cents[q.j] AS centroid,
           row_number() OVER (PARTITION BY key ORDER BY cents[q.j][1], q.j) - 1 AS rank
    FROM last, range(1, len(cents) + 1) q(j)
)
SELECT CAST(a.rank AS INTEGER) AS rank, CAST(a.cluster_id AS INTEGER) AS ids_cluster_id,
       CAST(b.cluster_id AS INTEGER) AS relabel_cluster_id, a.centroid AS ids_centroid, b.centroid AS relabel_centroid,
       sqrt(list_sum(list_transform(range(1, len(a.centroid) + 1), lambda i: (a.centroid[i] - b.centroid[i]) * (a.centroid[i] - b.centroid[i])))) AS difference,
       CAST(a.it AS INTEGER) AS ids_passes, CAST(b.it AS INTEGER) AS relabel_passes, a.converged AS ids_converged,
       b.converged AS relabel_converged
FROM ranked a JOIN ranked b ON a.rank = b.rank AND a.key = 'ids' AND b.key = 'relabel'
