WITH uses AS (
    SELECT business_id, 'city' AS kind, state, city AS spelling FROM businesses WHERE city IS NOT NULL
    UNION
    SELECT business_id, 'category', NULL, unnest([p FOR p IN string_split(categories, ', ') IF p <> '']) FROM businesses
)
SELECT *,
    first(spelling) OVER (
        PARTITION BY kind, state, lower(regexp_replace(spelling, '[\s\pZ]', '', 'g'))
        ORDER BY n_businesses DESC, spelling
    ) AS conformed
FROM (SELECT kind, state, spelling, count(*) AS n_businesses FROM uses GROUP BY kind, state, spelling)
QUALIFY spelling <> conformed
