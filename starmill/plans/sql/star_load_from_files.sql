WITH exported AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM delivered_businesses)
    QUALIFY count(*) OVER (PARTITION BY business_id) = 1
        AND list_has_any(string_split(categories, ', '), ['Food', 'Fast Food'])
),
located AS (
    SELECT * FROM exported
    WHERE COLUMNS(['latitude', 'longitude', 'state', 'city', 'postal_code', 'address']) IS NOT NULL
),
facts AS (
    SELECT business_id FROM reviews UNION ALL SELECT business_id FROM delivered_tips WHERE reason IS NULL
),
pieces AS (SELECT unnest(string_split(categories, ', ')) AS name FROM exported),
years AS (SELECT DISTINCT business_id, year(stamp) FROM delivered_stamps),
locations AS (SELECT DISTINCT latitude, longitude, state, city, postal_code, address FROM exported)
SELECT 'business' AS table_name, count(*) AS row_count FROM located
UNION ALL SELECT 'review', count(*) FROM facts SEMI JOIN located USING (business_id)
UNION ALL SELECT 'users', count(*) FROM site_users
UNION ALL SELECT 'businessCategories', count(*) FROM pieces
UNION ALL SELECT 'categories', count(DISTINCT name) FROM pieces
UNION ALL SELECT unnest(['year', 'month']), count(*) FROM years
UNION ALL SELECT unnest(['attributes', 'schedule']), count(*) FROM exported
UNION ALL SELECT 'location', count(*) FROM locations
