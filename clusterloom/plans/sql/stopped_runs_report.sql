-- Per run: last pass written, last complete pass, whether it stopped mid-pass, empty slots and repeated rows.
WITH h AS (
    SELECT DISTINCT ON (run_key, iteration, cluster_id) run_key, iteration, cluster_id, dataset, k, centroid, written_at
    FROM pass_history ORDER BY run_key, iteration, cluster_id, written_at, centroid
), s AS (
    SELECT run_key, iteration, any_value(k) AS k, count(*) AS slots,
           count(*) FILTER (WHERE cluster_id >= 0 AND cluster_id < k AND len(centroid) > 0) = any_value(k) AS complete
    FROM h GROUP BY run_key, iteration
), runs AS (
    SELECT run_key, max(iteration) AS last_iteration, max(iteration) FILTER (WHERE complete) AS last_complete,
           arg_max(slots < k, iteration) AS stopped
    FROM s GROUP BY run_key
), t AS (
    SELECT run_key, count(*) AS triples, count(*) FILTER (WHERE len(centroid) = 0) AS empty_slots FROM h GROUP BY run_key
), raw AS (
    SELECT run_key, count(*) AS n FROM pass_history GROUP BY run_key
)
SELECT runs.run_key, last_iteration, last_complete, stopped, empty_slots, raw.n - t.triples AS repeated_rows
FROM runs JOIN t USING (run_key) JOIN raw USING (run_key)
