WITH cells AS (
    SELECT 'businesses' AS table_name, column_name, column_type, cell, present
    FROM (DESCRIBE businesses)
    LEFT JOIN (
        SELECT *, true AS present FROM (SELECT COLUMNS(*)::VARCHAR FROM businesses)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'site_users' AS table_name, column_name, column_type, cell, present
    FROM (DESCRIBE site_users)
    LEFT JOIN (
        SELECT *, true AS present FROM (SELECT COLUMNS(*)::VARCHAR FROM site_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'reviews' AS table_name, column_name, column_type, cell, present
    FROM (DESCRIBE reviews)
    LEFT JOIN (
        SELECT *, true AS present FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'tips' AS table_name, column_name, column_type, cell, present
    FROM (DESCRIBE tips)
    LEFT JOIN (
        SELECT *, true AS present FROM (SELECT COLUMNS(*)::VARCHAR FROM tips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'checkins' AS table_name, column_name, column_type, cell, present
    FROM (DESCRIBE checkins)
    LEFT JOIN (
        SELECT *, true AS present FROM (SELECT COLUMNS(*)::VARCHAR FROM checkins)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
)
SELECT table_name, column_name,
    count(present) AS n_rows,
    count(present) - count(cell) AS n_null,
    count(DISTINCT CASE WHEN column_type = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END) AS n_distinct,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell = '') END AS n_empty,
    CASE WHEN column_type = 'VARCHAR' THEN max(strlen(cell)) END AS max_bytes
FROM cells
WHERE column_type NOT LIKE 'STRUCT%'
GROUP BY table_name, column_name, column_type
