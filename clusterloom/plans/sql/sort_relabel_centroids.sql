-- Each run's final centroids renumbered by ascending first coordinate, ties by old id.
WITH h AS (
    SELECT DISTINCT ON (run_key, iteration, cluster_id) run_key, iteration, cluster_id, dataset, k, centroid, written_at
    FROM pass_history ORDER BY run_key, iteration, cluster_id, written_at, centroid
), s AS (
    SELECT run_key, iteration,
           count(*) FILTER (WHERE cluster_id >= 0 AND cluster_id < k AND len(centroid) > 0) = any_value(k) AS complete
    FROM h GROUP BY run_key, iteration
), fin AS (
    SELECT run_key, max(iteration) AS iteration FROM s WHERE complete GROUP BY run_key
)
SELECT h.run_key, h.cluster_id,
       CAST(row_number() OVER (PARTITION BY h.run_key ORDER BY h.centroid[1], h.cluster_id) - 1 AS INTEGER) AS new_id,
       h.centroid
FROM h JOIN fin USING (run_key, iteration)
