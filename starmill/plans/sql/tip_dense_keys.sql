SELECT
    row_number() OVER (
        ORDER BY business_id NULLS FIRST, date NULLS FIRST, user_id NULLS FIRST,
            text NULLS FIRST, compliment_count NULLS FIRST
    ) AS tip_key,
    *
FROM tips
