-- One row per (dataset, point_id): the latest recorded delivery, ties to the vector that sorts first.
SELECT DISTINCT ON (dataset, point_id) dataset, point_id, features, recorded_at
FROM point_vectors
ORDER BY dataset, point_id, recorded_at DESC, features ASC NULLS FIRST
