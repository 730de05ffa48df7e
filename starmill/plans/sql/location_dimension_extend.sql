WITH locations AS (
    SELECT latitude, longitude, state, city, postal_code, address, bool_and(later) AS is_new
    FROM (SELECT *, false AS later FROM food UNION ALL BY NAME SELECT *, true AS later FROM changed_food)
    GROUP BY ALL
)
SELECT latitude, longitude, state, city, postal_code, address,
    row_number() OVER (
        ORDER BY is_new, latitude NULLS FIRST, longitude NULLS FIRST, state NULLS FIRST,
            city NULLS FIRST, postal_code NULLS FIRST, address NULLS FIRST
    ) AS location_id,
    is_new
FROM locations
