-- Per point file: width, line counts by status, distinct and repeated ids, first and last landing.
WITH d AS (
    SELECT path, line_no, min(line) AS line FROM point_lines GROUP BY path, line_no
), p AS (
    SELECT path, line_no, line,
           TRY_CAST(regexp_extract(path, '_d([0-9]+)[^/]*$', 1) AS INTEGER) AS width,
           regexp_full_match(line, '[ \t\r]*') AS blank,
           list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS toks
    FROM d
), c AS (
    SELECT *, TRY_CAST(toks[1] AS BIGINT) AS id,
        CASE WHEN blank THEN 'blank'
             WHEN regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
              AND len(toks) - 1 = width
              AND list_bool_and(list_transform(toks[2:], lambda t:
                    regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)))
             THEN 'valid' ELSE 'rejected' END AS status
    FROM p
), ids AS (
    SELECT path, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids
    FROM (SELECT path, id, count(*) AS n FROM c WHERE status = 'valid' GROUP BY path, id) GROUP BY path
), landed AS (
    SELECT path, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM point_lines GROUP BY path
), counts AS (
    SELECT path, any_value(width) AS width, count(*) AS lines,
           count(*) FILTER (WHERE status = 'blank') AS blank,
           count(*) FILTER (WHERE status = 'rejected') AS rejected,
           count(*) FILTER (WHERE status = 'valid') AS valid
    FROM c GROUP BY path
)
SELECT c.path, c.width, c.lines, c.blank, c.rejected, c.valid,
       coalesce(i.distinct_ids, 0) AS distinct_ids, coalesce(i.repeated_ids, 0) AS repeated_ids,
       l.first_landed, l.last_landed
FROM counts c LEFT JOIN ids i USING (path) JOIN landed l USING (path)
