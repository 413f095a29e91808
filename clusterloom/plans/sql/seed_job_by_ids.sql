-- Seed job on the large uniform file: the 7 ids from 0 to the largest id with the smallest md5 of '42:<id>', each with the
-- smallest of its valid lines' first 7 numbers.
WITH d AS (
    SELECT path, line_no, min(line) AS line FROM point_lines WHERE path = 'landing/uniform/u_d7_large.csv' GROUP BY path, line_no
), t AS (
    SELECT path, line_no, regexp_full_match(line, '[ \t\r]*') AS blank,
           list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS toks
    FROM d
), v AS (
    SELECT path, line_no, TRY_CAST(toks[1] AS BIGINT) AS point_id,
           list_transform(toks[2:8], lambda t: TRY_CAST(t AS DOUBLE)) AS features
    FROM t
    WHERE NOT blank AND regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
      AND len(toks) - 1 >= 7
      AND list_bool_and(list_transform(toks[2:], lambda t:
            regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)))
), drawn AS (
    SELECT i AS point_id, row_number() OVER (ORDER BY md5('42:' || i)) - 1 AS cluster_id FROM (SELECT unnest(range(0, (SELECT max(point_id) + 1 FROM v))) AS i) r
)
SELECT CAST(drawn.cluster_id AS INTEGER) AS cluster_id, drawn.point_id, min(v.features) AS centroid
FROM drawn JOIN v USING (point_id) WHERE drawn.cluster_id < 7
GROUP BY drawn.cluster_id, drawn.point_id
