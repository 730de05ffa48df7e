SELECT category, year(date)::INTEGER AS year,
    count(*) FILTER (NOT is_tip) AS n_reviews,
    count(*) FILTER (is_tip) AS n_tips,
    count(DISTINCT user_id) AS n_users,
    avg(stars) AS avg_stars
FROM feedback JOIN food_categories USING (business_id) SEMI JOIN kept USING (business_id)
WHERE date IS NOT NULL
GROUP BY ALL
