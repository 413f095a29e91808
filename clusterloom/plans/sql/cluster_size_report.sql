-- Seven groups of blobs_d8_main after five passes from the points ranked first by md5 of '42:<id>'; sizes
-- count the points nearest to each final centroid.  One CTE pair per pass: label (ties to the lowest id),
-- then the mean per cluster; a cluster without points keeps its centroid.
WITH p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE dataset = 'blobs_d8_main' AND features IS NOT NULL AND len(features) = 8
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), c0 AS (
    SELECT CAST(rn - 1 AS INTEGER) AS cluster_id, features AS centroid FROM (
        SELECT features, row_number() OVER (ORDER BY md5('42:' || point_id), features) AS rn FROM p
    ) WHERE rn <= 7
)
, l1 AS (
    SELECT point_id, features, cluster_id FROM (
        SELECT p.point_id, p.recorded_at, p.features, c.cluster_id,
               row_number() OVER (PARTITION BY p.point_id, p.features, p.recorded_at ORDER BY
                   list_sum(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))),
                   c.cluster_id) AS r
        FROM p CROSS JOIN c0 c
    ) WHERE r = 1
)
, m1 AS (
    SELECT cluster_id, list(v ORDER BY j) AS centroid FROM (
        SELECT cluster_id, j, avg(features[j]) AS v FROM l1, range(1, 9) t(j) GROUP BY cluster_id, j
    ) GROUP BY cluster_id
), c1 AS (
    SELECT o.cluster_id, coalesce(m.centroid, o.centroid) AS centroid FROM c0 o LEFT JOIN m1 m USING (cluster_id)
)
, l2 AS (
    SELECT point_id, features, cluster_id FROM (
        SELECT p.point_id, p.recorded_at, p.features, c.cluster_id,
               row_number() OVER (PARTITION BY p.point_id, p.features, p.recorded_at ORDER BY
                   list_sum(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))),
                   c.cluster_id) AS r
        FROM p CROSS JOIN c1 c
    ) WHERE r = 1
)
, m2 AS (
    SELECT cluster_id, list(v ORDER BY j) AS centroid FROM (
        SELECT cluster_id, j, avg(features[j]) AS v FROM l2, range(1, 9) t(j) GROUP BY cluster_id, j
    ) GROUP BY cluster_id
), c2 AS (
    SELECT o.cluster_id, coalesce(m.centroid, o.centroid) AS centroid FROM c1 o LEFT JOIN m2 m USING (cluster_id)
)
, l3 AS (
    SELECT point_id, features, cluster_id FROM (
        SELECT p.point_id, p.recorded_at, p.features, c.cluster_id,
               row_number() OVER (PARTITION BY p.point_id, p.features, p.recorded_at ORDER BY
                   list_sum(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))),
                   c.cluster_id) AS r
        FROM p CROSS JOIN c2 c
    ) WHERE r = 1
)
, m3 AS (
    SELECT cluster_id, list(v ORDER BY j) AS centroid FROM (
        SELECT cluster_id, j, avg(features[j]) AS v FROM l3, range(1, 9) t(j) GROUP BY cluster_id, j
    ) GROUP BY cluster_id
), c3 AS (
    SELECT o.cluster_id, coalesce(m.centroid, o.centroid) AS centroid FROM c2 o LEFT JOIN m3 m USING (cluster_id)
)
, l4 AS (
    SELECT point_id, features, cluster_id FROM (
        SELECT p.point_id, p.recorded_at, p.features, c.cluster_id,
               row_number() OVER (PARTITION BY p.point_id, p.features, p.recorded_at ORDER BY
                   list_sum(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))),
                   c.cluster_id) AS r
        FROM p CROSS JOIN c3 c
    ) WHERE r = 1
)
, m4 AS (
    SELECT cluster_id, list(v ORDER BY j) AS centroid FROM (
        SELECT cluster_id, j, avg(features[j]) AS v FROM l4, range(1, 9) t(j) GROUP BY cluster_id, j
    ) GROUP BY cluster_id
), c4 AS (
    SELECT o.cluster_id, coalesce(m.centroid, o.centroid) AS centroid FROM c3 o LEFT JOIN m4 m USING (cluster_id)
)
, l5 AS (
    SELECT point_id, features, cluster_id FROM (
        SELECT p.point_id, p.recorded_at, p.features, c.cluster_id,
               row_number() OVER (PARTITION BY p.point_id, p.features, p.recorded_at ORDER BY
                   list_sum(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))),
                   c.cluster_id) AS r
        FROM p CROSS JOIN c4 c
    ) WHERE r = 1
)
, m5 AS (
    SELECT cluster_id, list(v ORDER BY j) AS centroid FROM (
        SELECT cluster_id, j, avg(features[j]) AS v FROM l5, range(1, 9) t(j) GROUP BY cluster_id, j
    ) GROUP BY cluster_id
), c5 AS (
    SELECT o.cluster_id, coalesce(m.centroid, o.centroid) AS centroid FROM c4 o LEFT JOIN m5 m USING (cluster_id)
)
, fin AS (
    SELECT point_id, features, cluster_id FROM (
        SELECT p.point_id, p.recorded_at, p.features, c.cluster_id,
               row_number() OVER (PARTITION BY p.point_id, p.features, p.recorded_at ORDER BY
                   list_sum(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))),
                   c.cluster_id) AS r
        FROM p CROSS JOIN c5 c
    ) WHERE r = 1
)
SELECT c.cluster_id, c.centroid, count(f.point_id) AS size
FROM c5 c LEFT JOIN fin f USING (cluster_id) GROUP BY c.cluster_id, c.centroid
