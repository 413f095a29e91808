-- Valid run-log records, one per (host, line_no) (earliest written copy), with the true pass count.
WITH d AS (
    SELECT DISTINCT ON (host, line_no) host, line_no, line, written_at
    FROM run_log_lines ORDER BY host, line_no, written_at, line
), f AS (
    SELECT *, list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS x
    FROM d WHERE NOT regexp_full_match(line, '[ \t\r]*')
), t AS (
    SELECT host, line_no, written_at,
           TRY_CAST(x[1] AS BIGINT) AS n_rows, TRY_CAST(x[2] AS INTEGER) AS n_dims, TRY_CAST(x[3] AS INTEGER) AS k,
           TRY_CAST(x[4] AS INTEGER) AS logged, TRY_CAST(x[5] AS DOUBLE) AS seconds, x
    FROM f
    WHERE len(x) = 5
      AND regexp_full_match(x[1], '[0-9]+') AND regexp_full_match(x[2], '[0-9]+')
      AND regexp_full_match(x[3], '[0-9]+') AND regexp_full_match(x[4], '[0-9]+')
      AND regexp_full_match(x[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT host, line_no, n_rows, n_dims, k, logged - 1 AS passes, seconds, written_at
FROM t
WHERE n_rows IS NOT NULL AND n_dims IS NOT NULL AND k IS NOT NULL AND logged IS NOT NULL
  AND isfinite(seconds) AND seconds >= 0 AND logged >= 1
