-- Each run's final centroids (highest pass holding every slot), as written in keyed text and read back.
WITH h AS (
    SELECT DISTINCT ON (run_key, iteration, cluster_id) run_key, iteration, cluster_id, dataset, k, centroid, written_at
    FROM pass_history ORDER BY run_key, iteration, cluster_id, written_at, centroid
), s AS (
    SELECT run_key, iteration,
           count(*) FILTER (WHERE cluster_id >= 0 AND cluster_id < k AND len(centroid) > 0) = any_value(k) AS complete
    FROM h GROUP BY run_key, iteration
), fin AS (
    SELECT h.run_key, h.cluster_id, h.centroid
    FROM h JOIN (SELECT run_key, max(iteration) AS iteration FROM s WHERE complete GROUP BY run_key) f USING (run_key, iteration)
    WHERE h.cluster_id >= 0 AND h.cluster_id < h.k
)
SELECT run_key, cluster_id, centroid FROM fin
