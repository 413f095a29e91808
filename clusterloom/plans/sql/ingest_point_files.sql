-- Every valid point line (exactly the file's width of finite numbers after an integer id), typed.
WITH d AS (
    SELECT path, line_no, min(line) AS line FROM point_lines GROUP BY path, line_no
), p AS (
    SELECT path, line_no,
           TRY_CAST(regexp_extract(path, '_d([0-9]+)[^/]*$', 1) AS INTEGER) AS width,
           regexp_full_match(line, '[ \t\r]*') AS blank,
           list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS toks
    FROM d
)
SELECT path, line_no, TRY_CAST(toks[1] AS BIGINT) AS point_id,
       list_transform(toks[2:], lambda t: TRY_CAST(t AS DOUBLE)) AS features
FROM p
WHERE NOT blank AND regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
  AND len(toks) - 1 = width
  AND list_bool_and(list_transform(toks[2:], lambda t:
        regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)))
