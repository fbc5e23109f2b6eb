-- Valid 2-D projection lines: a non-empty word and exactly two finite decimal numbers.
WITH fields AS (
    SELECT source, line_no, line, string_split(line, ',') AS f FROM projection_lines
), judged AS (
    SELECT source, line_no, line, f[1] AS word,
           list_transform(f[2:], lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS vals
    FROM fields
)
SELECT source, line_no, word, list_transform(vals, lambda x: CAST(x AS DOUBLE)) AS vector
FROM judged
WHERE NOT regexp_matches(line, '^\s*$') AND contains(line, ',') AND word <> '' AND len(vals) = 2
  AND list_bool_and(list_transform(vals, lambda x:
        regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND isfinite(TRY_CAST(x AS DOUBLE))))
