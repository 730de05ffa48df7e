WITH links (reference, parent) AS (
    VALUES ('reviews.business_id', 'business'), ('reviews.user_id', 'user'), ('tips.business_id', 'business'),
        ('tips.user_id', 'user'), ('checkins.business_id', 'business')
),
used AS (
    SELECT 'reviews.business_id' AS reference, business_id AS id, true AS is_used FROM reviews
    UNION ALL SELECT 'reviews.user_id', user_id, true FROM reviews
    UNION ALL SELECT 'tips.business_id', business_id, true FROM tips
    UNION ALL SELECT 'tips.user_id', user_id, true FROM tips
    UNION ALL SELECT 'checkins.business_id', business_id, true FROM checkins
),
defined AS (
    SELECT reference, id, true AS is_defined
    FROM (
        SELECT 'business' AS parent, business_id AS id FROM businesses
        UNION ALL SELECT 'user', user_id FROM site_users
    )
    JOIN links USING (parent)
)
SELECT reference,
    count(is_used) AS n_rows,
    count(is_used) FILTER (id IS NULL) AS null_rows,
    count(id) FILTER (is_defined IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (is_defined IS NULL) AS orphan_keys,
    count(is_defined) FILTER (is_used IS NULL) AS unused_parents
FROM links LEFT JOIN (SELECT * FROM used FULL JOIN defined USING (reference, id)) USING (reference)
GROUP BY reference
