-- Point lines trimmed of outer ASCII white space, without the lines left empty.
SELECT path, line_no, t AS line FROM (
    SELECT path, line_no, regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS t FROM point_lines
) WHERE length(t) > 0
