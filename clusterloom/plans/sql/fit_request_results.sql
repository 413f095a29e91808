WITH requests AS (
    SELECT DISTINCT request_id, dataset, k, repeats FROM fit_requests
),
asked AS (
    SELECT request_id, dataset, k, CAST(n AS INTEGER) AS repeat
    FROM requests, LATERAL (SELECT unnest(generate_series(1, repeats)) AS n)
),
outcomes AS (SELECT DISTINCT * FROM fit_results),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id, repeat
        ORDER BY written_at DESC, error NULLS FIRST, passes NULLS FIRST, converged NULLS FIRST, cost NULLS FIRST, seconds NULLS FIRST
    ) AS place
    FROM outcomes
),
failures AS (
    SELECT request_id, repeat, list(error ORDER BY written_at, error) AS reasons
    FROM outcomes WHERE error IS NOT NULL GROUP BY request_id, repeat
)
SELECT
    a.request_id, a.repeat, a.dataset, a.k,
    CASE WHEN r.request_id IS NULL THEN 'missing' WHEN r.error IS NULL THEN 'done' ELSE 'failed' END AS status,
    coalesce(f.reasons, []) AS reasons,
    r.passes, r.converged, r.cost, r.seconds
FROM asked a
LEFT JOIN ranked r ON r.request_id = a.request_id AND r.repeat = a.repeat AND r.place = 1
LEFT JOIN failures f ON f.request_id = a.request_id AND f.repeat = a.repeat
