-- The first point file (by path) whose non-blank lines all parse, read as typed points: an integer id, then ASCII
-- decimals or NaN / Infinity (any case, optional sign); widths may differ between lines.
WITH d AS (
    SELECT path, line_no, min(line) AS line FROM point_lines GROUP BY path, line_no
), t AS (
    SELECT path, line_no, regexp_full_match(line, '[ \t\r]*') AS blank,
           list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS toks
    FROM d
), c AS (
    SELECT *, blank OR (regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
              AND list_bool_and(list_transform(toks[2:], lambda t:
                    regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(lower(t), '[+-]?(nan|infinity)')))) AS ok
    FROM t
), chosen AS (
    SELECT min(path) AS path FROM (SELECT path FROM c GROUP BY path HAVING bool_and(ok))
)
SELECT c.path, c.line_no, TRY_CAST(c.toks[1] AS BIGINT) AS id, list_transform(c.toks[2:], lambda t: TRY_CAST(t AS DOUBLE)) AS features
FROM c JOIN chosen USING (path) WHERE NOT c.blank
