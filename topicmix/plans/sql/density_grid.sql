-- Valid 2-D projection lines binned into 5x5 cells.
WITH fields AS (
    SELECT line, string_split(line, ',') AS f FROM projection_lines
), judged AS (
    SELECT line, f[1] AS word,
           list_transform(f[2:], lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS vals
    FROM fields
), valid AS (
    SELECT list_transform(vals, lambda x: CAST(x AS DOUBLE)) AS v
    FROM judged
    WHERE NOT regexp_matches(line, '^\s*$') AND contains(line, ',') AND word <> '' AND len(vals) = 2
      AND list_bool_and(list_transform(vals, lambda x:
            regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            AND isfinite(TRY_CAST(x AS DOUBLE))))
)
SELECT CAST(floor(v[1] / 5) AS BIGINT) AS cell_x, CAST(floor(v[2] / 5) AS BIGINT) AS cell_y, count(*) AS n
FROM valid
GROUP BY ALL
