-- The id-seeded job on the large uniform file: valid lines with at least 7 numbers (first 7 kept),
-- seeds from the 7 ids from 0 to the largest id first by md5 of '42:<id>', empty clusters to the origin, at most 100 passes.
WITH RECURSIVE d AS (
    SELECT path, line_no, min(line) AS line FROM point_lines WHERE path = 'landing/uniform/u_d7_large.csv' GROUP BY path, line_no
), t AS (
    SELECT path, line_no, regexp_full_match(line, '[ \t\r]*') AS blank,
           list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS toks
    FROM d
), v AS (
    SELECT path, line_no, TRY_CAST(toks[1] AS BIGINT) AS point_id, len(toks) - 1 AS n_values,
           list_transform(toks[2:], lambda t: TRY_CAST(t AS DOUBLE)) AS values
    FROM t
    WHERE NOT blank AND regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
      AND list_bool_and(list_transform(toks[2:], lambda t:
            regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)))
), pts AS (
    SELECT path AS src, point_id, values[1:7] AS features, line_no AS recorded_at FROM v WHERE n_values >= 7
), models AS (
    SELECT 'job' AS key, 'landing/uniform/u_d7_large.csv' AS src, list(centroid ORDER BY rn) AS cents FROM (
        SELECT d.rn, (SELECT min(features) FROM pts WHERE pts.point_id = d.i) AS centroid
        FROM (SELECT i, row_number() OVER (ORDER BY md5('42:' || i)) AS rn FROM (SELECT unnest(range(0, (SELECT max(point_id) + 1 FROM pts))) AS i) r) d WHERE d.rn <= 7
    )
), fit(key, src, it, cents, done, converged) AS (
    SELECT key, src, 0, cents, false, false FROM models
    UNION ALL
    SELECT key, src, it + 1, moved, shift <= 0 OR it + 1 >= 100, shift <= 0 FROM (
        SELECT key, src, it, nc AS moved, cents FROM (
            SELECT f.key, f.src, f.it, f.cents, (
                SELECT list(coalesce(m.c, list_transform(f.cents[r.j], lambda x: 0.0)) ORDER BY r.j)
                FROM range(1, len(f.cents) + 1) r(j) LEFT JOIN (
                    SELECT lab, list(v ORDER BY dim) AS c FROM (
                        SELECT lab, dim, list_sum(list(x[dim] ORDER BY point_id, x, recorded_at)) / count(*) AS v
                        FROM (
                            SELECT p.*, list_position(d2, list_min(d2)) AS lab FROM (
                                SELECT pts.point_id, pts.recorded_at, pts.features AS x,
                                       list_transform(f.cents, lambda c: list_sum(list_transform(range(1, len(c) + 1),
                                       lambda i: (pts.features[i] - c[i]) * (pts.features[i] - c[i])))) AS d2
                                FROM pts WHERE pts.src = f.src
                            ) p
                        ) q, range(1, len(q.x) + 1) t(dim)
                        GROUP BY lab, dim
                    ) GROUP BY lab
                ) m ON m.lab = r.j
            ) AS nc
            FROM fit f WHERE NOT f.done
        )
    ), LATERAL (
        SELECT max(sqrt(list_sum(list_transform(range(1, len(cents[j]) + 1), lambda i: (moved[j][i] - cents[j][i]) * (moved[j][i] - cents[j][i])))))
               AS shift
        FROM range(1, len(cents) + 1) q(j)
    )
), last AS (
    SELECT * FROM fit WHERE done
)
SELECT CAST(q.j - 1 AS INTEGER) AS cluster_id, l.cents[q.j] AS centroid, CAST(l.it AS INTEGER) AS passes, l.converged
FROM last l, range(1, len(l.cents) + 1) q(j)
