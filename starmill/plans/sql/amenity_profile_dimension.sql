WITH cleaned AS (
    SELECT business_id,
        regexp_replace(nullif(attributes.Alcohol, 'None'), '(?s)^u?''(.*)''$', '\1') AS alcohol,
        regexp_replace(nullif(attributes.WiFi, 'None'), '(?s)^u?''(.*)''$', '\1') AS wifi,
        regexp_replace(nullif(attributes.NoiseLevel, 'None'), '(?s)^u?''(.*)''$', '\1') AS noise_level,
        regexp_replace(nullif(attributes.RestaurantsAttire, 'None'), '(?s)^u?''(.*)''$', '\1') AS attire,
        regexp_replace(nullif(attributes.RestaurantsPriceRange2, 'None'), '(?s)^u?''(.*)''$', '\1') AS price_range
    FROM food
)
SELECT business_id,
    dense_rank() OVER (
        ORDER BY alcohol NULLS FIRST, wifi NULLS FIRST, noise_level NULLS FIRST,
            attire NULLS FIRST, price_range NULLS FIRST
    ) AS profile_id,
    alcohol, wifi, noise_level, attire, price_range
FROM cleaned
