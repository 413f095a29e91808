-- Per past run and cluster id: points of the run's dataset nearest to the run's final centroids (possibly 0).
WITH h AS (
    SELECT DISTINCT ON (run_key, iteration, cluster_id) run_key, iteration, cluster_id, dataset, k, centroid, written_at
    FROM pass_history ORDER BY run_key, iteration, cluster_id, written_at, centroid
), s AS (
    SELECT run_key, iteration,
           count(*) FILTER (WHERE cluster_id >= 0 AND cluster_id < k
                            AND len(centroid) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)) = any_value(k) AS complete
    FROM h GROUP BY run_key, iteration
), fin AS (
    SELECT h.run_key, h.dataset, h.k, h.cluster_id, h.centroid
    FROM h JOIN (SELECT run_key, max(iteration) AS iteration FROM s WHERE complete GROUP BY run_key) f USING (run_key, iteration)
    WHERE h.cluster_id >= 0 AND h.cluster_id < h.k
), p AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at FROM point_vectors
    WHERE features IS NOT NULL
      AND len(features) = TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER)
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), ranked AS (
    SELECT f.run_key, p.point_id, p.features, p.recorded_at, f.cluster_id,
           row_number() OVER (PARTITION BY f.run_key, p.point_id, p.features, p.recorded_at ORDER BY
               list_sum(list_transform(range(1, len(p.features) + 1), lambda i: (p.features[i] - f.centroid[i]) * (p.features[i] - f.centroid[i]))),
               f.cluster_id) AS r
    FROM fin f JOIN p USING (dataset)
)
SELECT f.run_key, f.cluster_id, count(r.point_id) AS size
FROM fin f LEFT JOIN (SELECT * FROM ranked WHERE r = 1) r USING (run_key, cluster_id)
GROUP BY f.run_key, f.cluster_id
