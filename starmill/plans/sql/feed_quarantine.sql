SELECT source, line_id, file_name,
    CASE WHEN object IS NULL THEN 'not_an_object' ELSE 'no_business_id' END AS reason,
    line
FROM json_lines
WHERE business_id IS NULL AND regexp_matches(line, '\S')
UNION ALL
SELECT 'tip_lines', line_id, file_name, reason, line FROM delivered_tips WHERE reason IS NOT NULL
