-- Distance each cluster moved from the previous pass, paired by cluster id.
WITH h AS (
    SELECT DISTINCT ON (run_key, iteration, cluster_id) run_key, iteration, cluster_id, dataset, k, centroid, written_at
    FROM pass_history ORDER BY run_key, iteration, cluster_id, written_at, centroid
), c AS (SELECT * FROM h WHERE len(centroid) > 0)
SELECT a.run_key, a.iteration, a.cluster_id,
       sqrt(list_sum(list_transform(range(1, len(a.centroid) + 1), lambda i: (a.centroid[i] - b.centroid[i]) * (a.centroid[i] - b.centroid[i])))) AS shift
FROM c a JOIN c b ON a.run_key = b.run_key AND a.cluster_id = b.cluster_id AND a.iteration = b.iteration + 1
WHERE len(a.centroid) = len(b.centroid)
