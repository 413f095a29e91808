-- The id-seeded fit of blobs_d8_main: seeds are the points of the 7 ids in [0, max id + 1) first by md5 of '42:<id>',
-- cluster ids stay, passes run until no centroid moves or 100 passes.
WITH RECURSIVE pts AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE dataset = 'blobs_d8_main' AND features IS NOT NULL AND len(features) = 8
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), bound AS (
    SELECT max(point_id) + 1 AS r FROM pts
), seeds AS (
    SELECT CAST(d.rn - 1 AS INTEGER) AS cluster_id, (SELECT min(features) FROM pts WHERE pts.point_id = d.i) AS centroid
    FROM (SELECT i, row_number() OVER (ORDER BY md5('42:' || i)) AS rn FROM bound, range(0, bound.r) t(i)) d
    WHERE d.rn <= 7
), fit(it, cents, done, converged) AS (
    SELECT 0, (SELECT list(centroid ORDER BY cluster_id) FROM seeds), false, false
    UNION ALL
    SELECT it + 1, moved, shift <= 0 OR it + 1 >= 100, shift <= 0 FROM (
        SELECT it, nc AS moved, cents FROM (
            SELECT f.it, f.cents, (
                SELECT list(coalesce(m.c, f.cents[r.j]) ORDER BY r.j)
                FROM range(1, len(f.cents) + 1) r(j) LEFT JOIN (
                    SELECT lab, list(v ORDER BY dim) AS c FROM (
                        SELECT lab, dim, list_sum(list(features[dim] ORDER BY point_id, features, recorded_at)) / count(*) AS v
                        FROM (
                            SELECT pts.*, list_position(d2, list_min(d2)) AS lab FROM (
                                SELECT pts.*, list_transform(f.cents, lambda c: list_sum(list_transform(range(1, 9),
                                       lambda i: (pts.features[i] - c[i]) * (pts.features[i] - c[i])))) AS d2
                                FROM pts
                            ) pts
                        ), range(1, 9) t(dim)
                        GROUP BY lab, dim
                    ) GROUP BY lab
                ) m ON m.lab = r.j
            ) AS nc
            FROM fit f WHERE NOT f.done
        )
    ), LATERAL (
        SELECT max(sqrt(list_sum(list_transform(range(1, 9), lambda i: (moved[j][i] - cents[j][i]) * (moved[j][i] - cents[j][i])))))
               AS shift
        FROM range(1, len(cents) + 1) q(j)
    )
), last AS (
    SELECT * FROM fit WHERE done
)
SELECT CAST(j - 1 AS INTEGER) AS cluster_id, cents[j] AS centroid, CAST(it AS INTEGER) AS passes, converged
FROM last, range(1, len(cents) + 1) q(j)
