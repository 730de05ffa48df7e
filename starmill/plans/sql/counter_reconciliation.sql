WITH counted AS (
    SELECT 'business' AS entity, business_id AS entity_id, b.review_count AS stated_count, b.stars AS stated_stars,
        count(r.review_id) AS actual_count, avg(r.stars) AS actual_stars
    FROM businesses b LEFT JOIN reviews r USING (business_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'user', user_id, u.review_count, u.average_stars, count(r.review_id), avg(r.stars)
    FROM site_users u LEFT JOIN reviews r USING (user_id)
    GROUP BY ALL
)
SELECT entity, entity_id, stated_count, actual_count,
    CASE
        WHEN stated_count = actual_count THEN 'equal'
        WHEN stated_count > actual_count THEN 'overstated'
        WHEN stated_count < actual_count THEN 'understated'
        ELSE 'unknown'
    END AS count_status,
    stated_stars, actual_stars
FROM counted
