-- Every delivered row whose id is at most 999 (rows = 1000); negative ids pass.
SELECT dataset, point_id, features, recorded_at FROM point_vectors WHERE point_id <= 999
