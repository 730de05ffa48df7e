WITH top_level AS (
    SELECT source, line_id, unnest(json_keys(object)) AS path, unnest(json_extract(object, '$.*')) AS value
    FROM json_lines
),
all_levels AS (
    SELECT * FROM top_level
    UNION ALL
    SELECT source, line_id, path || '.' || unnest(json_keys(value)), unnest(json_extract(value, '$.*'))
    FROM top_level
    WHERE json_type(value) = 'OBJECT'
)
SELECT source, path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN if(regexp_matches(value::VARCHAR, '[.eE]'), 'decimal', 'integer')
        ELSE lower(coalesce(json_type(value), 'NULL'))
    END AS json_type,
    count(DISTINCT line_id) AS n_lines
FROM all_levels
GROUP BY ALL
