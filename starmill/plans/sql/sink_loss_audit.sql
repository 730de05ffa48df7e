WITH numbers AS (
    SELECT 'businesses.latitude' AS column_name, latitude AS number FROM businesses
    UNION ALL SELECT 'businesses.longitude', longitude FROM businesses
    UNION ALL SELECT 'businesses.stars', stars FROM businesses
    UNION ALL SELECT 'site_users.average_stars', average_stars FROM site_users
    UNION ALL
    SELECT unnest(['businesses.latitude', 'businesses.longitude', 'businesses.stars', 'site_users.average_stars']), NULL
),
texts AS (
    SELECT 'businesses.categories' AS column_name, categories AS text FROM businesses
    UNION ALL SELECT 'reviews.text', text FROM reviews
    UNION ALL SELECT 'tips.text', text FROM tips
    UNION ALL SELECT unnest(['businesses.categories', 'reviews.text', 'tips.text']), NULL
)
SELECT column_name,
    count(number) AS n_values,
    count(*) FILTER (abs(number) < 1e15 AND regexp_matches(number::VARCHAR, '\.\d{5}|e-')) AS n_rounded,
    count(*) FILTER (abs(number) >= 1e15) AS n_unfit
FROM numbers
GROUP BY column_name
UNION ALL
SELECT column_name, count(text), 0, count(*) FILTER (strlen(text) > 4000) FROM texts GROUP BY column_name
