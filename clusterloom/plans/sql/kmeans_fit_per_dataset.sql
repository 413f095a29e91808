-- One fit per dataset, all in one statement: min(5, points) seeds first by md5 of '7:<id>', at most 10 passes,
-- threshold 0, empty clusters stay; per dataset and cluster the centroid, size under the final centroids, passes
-- and convergence.
WITH RECURSIVE pts AS (
    SELECT DISTINCT dataset AS src, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), ranked AS (
    SELECT src, features, row_number() OVER (PARTITION BY src ORDER BY md5('7:' || point_id), features) AS rn FROM pts
), models AS (
    SELECT src AS key, src, list(features ORDER BY rn) AS cents FROM ranked WHERE rn <= 5 GROUP BY src
), fit(key, src, it, cents, done, converged) AS (
    SELECT key, src, 0, cents, false, false FROM models
    UNION ALL
    SELECT key, src, it + 1, moved, shift <= 0 OR it + 1 >= 10, shift <= 0 FROM (
        SELECT key, src, it, nc AS moved, cents FROM (
            SELECT f.key, f.src, f.it, f.cents, (
                SELECT list(coalesce(m.c, f.cents[r.j]) ORDER BY r.j)
                FROM range(1, len(f.cents) + 1) r(j) LEFT JOIN (
                    SELECT lab, list(v ORDER BY dim) AS c FROM (
                        SELECT lab, dim, list_sum(list(features[dim] ORDER BY point_id, features, recorded_at)) / count(*) AS v
                        FROM (
                            SELECT p.*, list_position(d2, list_min(d2)) AS lab FROM (
                                SELECT pts.*, list_transform(f.cents, lambda c: list_sum(list_transform(range(1, len(c) + 1),
                                       lambda i: (pts.features[i] - c[i]) * (pts.features[i] - c[i])))) AS d2
                                FROM pts WHERE pts.src = f.src
                            ) p
                        ) q, range(1, len(q.features) + 1) t(dim)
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
), final AS (
    SELECT l.key, list_position(d2, list_min(d2)) - 1 AS cluster_id FROM last l JOIN (
        SELECT pts.*, l2.key AS k2, list_transform(l2.cents, lambda c: list_sum(list_transform(range(1, len(c) + 1),
               lambda i: (pts.features[i] - c[i]) * (pts.features[i] - c[i])))) AS d2
        FROM pts JOIN last l2 ON pts.src = l2.src
    ) x ON x.k2 = l.key
)
SELECT l.key AS dataset, CAST(q.j - 1 AS INTEGER) AS cluster_id, l.cents[q.j] AS centroid,
       (SELECT count(*) FROM final f WHERE f.key = l.key AND f.cluster_id = q.j - 1) AS size,
       CAST(l.it AS INTEGER) AS passes, l.converged
FROM last l, range(1, len(l.cents) + 1) q(j)
