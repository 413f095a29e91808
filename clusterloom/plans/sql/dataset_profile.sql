-- Per dataset: rows, distinct rows, usable points, rejects by reason, id range and holes.
WITH base AS (
    SELECT *, TRY_CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER) AS width FROM point_vectors
), d AS (
    SELECT DISTINCT dataset, point_id, features, recorded_at, width FROM base
), c AS (
    SELECT *, CASE
        WHEN features IS NULL THEN 'null'
        WHEN len(features) <> width THEN 'length'
        WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
        WHEN list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
    END AS reason
    FROM d
), ids AS (
    SELECT dataset, count(DISTINCT point_id) AS distinct_ids, min(point_id) AS min_id, max(point_id) AS max_id,
           count(DISTINCT point_id) FILTER (WHERE point_id >= 0) AS non_negative
    FROM c WHERE reason IS NULL GROUP BY dataset
), rows AS (
    SELECT dataset, count(*) AS rows FROM base GROUP BY dataset
), reasons AS (
    SELECT dataset, count(*) AS distinct_rows,
           count(*) FILTER (WHERE reason IS NULL) AS points,
           count(*) FILTER (WHERE reason = 'null') AS null_vectors,
           count(*) FILTER (WHERE reason = 'length') AS bad_length,
           count(*) FILTER (WHERE reason = 'null_element') AS null_elements,
           count(*) FILTER (WHERE reason = 'not_finite') AS not_finite
    FROM c GROUP BY dataset
)
SELECT r.dataset, r.rows, s.distinct_rows, s.points, s.null_vectors, s.bad_length, s.null_elements, s.not_finite,
       coalesce(i.distinct_ids, 0) AS distinct_ids, i.min_id, i.max_id,
       CASE WHEN i.max_id IS NULL OR i.max_id < 0 THEN 0 ELSE i.max_id + 1 - i.non_negative END AS holes
FROM rows r JOIN reasons s USING (dataset) LEFT JOIN ids i USING (dataset)
