SELECT
    CASE grouping(state, city, postal_code)
        WHEN 0 THEN 'postal_code' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all'
    END AS level,
    state, city, postal_code,
    count(DISTINCT business_id) AS n_businesses,
    count(*) FILTER (NOT is_tip) AS n_reviews,
    count(*) FILTER (is_tip) AS n_tips,
    avg(feedback.stars) AS avg_stars
FROM kept LEFT JOIN feedback USING (business_id)
GROUP BY ROLLUP (state, city, postal_code)
HAVING count(*) > 0
