-- Per run: the first complete pass after which no centroid moved more than 0, its largest move, the last complete pass.
WITH h AS (
    SELECT DISTINCT ON (run_key, iteration, cluster_id) run_key, iteration, cluster_id, dataset, k, centroid, written_at
    FROM pass_history ORDER BY run_key, iteration, cluster_id, written_at, centroid
), s AS (
    SELECT run_key, iteration, max(written_at) AS last_written,
           count(*) FILTER (WHERE cluster_id >= 0 AND cluster_id < k AND len(centroid) > 0) = any_value(k)
           AND min(len(centroid)) FILTER (WHERE cluster_id >= 0 AND cluster_id < k AND len(centroid) > 0)
             = max(len(centroid)) FILTER (WHERE cluster_id >= 0 AND cluster_id < k AND len(centroid) > 0) AS complete
    FROM h GROUP BY run_key, iteration
), slots AS (
    SELECT h.* FROM h JOIN s USING (run_key, iteration)
    WHERE s.complete AND h.cluster_id >= 0 AND h.cluster_id < h.k AND len(h.centroid) > 0
), shifts AS (
    SELECT a.run_key, a.iteration,
           sqrt(list_sum(list_transform(range(1, len(a.centroid) + 1), lambda i: (a.centroid[i] - b.centroid[i]) * (a.centroid[i] - b.centroid[i])))) AS shift
    FROM slots a JOIN slots b ON a.run_key = b.run_key AND a.cluster_id = b.cluster_id AND a.iteration = b.iteration + 1
), passes AS (
    SELECT x.run_key, x.iteration, max(x.shift) AS max_shift, CAST(count(*) FILTER (WHERE x.shift > 0) AS INTEGER) AS moved,
           (epoch_us(any_value(cur.last_written)) - epoch_us(any_value(prev.last_written))) / 1e6 AS seconds
    FROM shifts x
    JOIN s cur ON cur.run_key = x.run_key AND cur.iteration = x.iteration
    JOIN s prev ON prev.run_key = x.run_key AND prev.iteration = x.iteration - 1
    GROUP BY x.run_key, x.iteration
), first AS (
    SELECT run_key, arg_min(iteration, iteration) AS converged_at, arg_min(max_shift, iteration) AS max_shift
    FROM passes WHERE max_shift <= 0 GROUP BY run_key
), last AS (
    SELECT run_key, max(iteration) AS last_complete FROM s WHERE complete GROUP BY run_key
)
SELECT r.run_key, f.converged_at, f.max_shift, l.last_complete
FROM (SELECT DISTINCT run_key FROM h) r LEFT JOIN first f USING (run_key) LEFT JOIN last l USING (run_key)
