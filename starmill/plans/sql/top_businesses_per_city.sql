WITH rated AS (
    SELECT state, city, business_id, count(reviews.stars) AS n_ratings, sum(reviews.stars) / n_ratings AS avg_stars
    FROM kept JOIN reviews USING (business_id)
    GROUP BY state, city, business_id
    HAVING n_ratings >= 5
)
SELECT state, city,
    (row_number() OVER (PARTITION BY state, city ORDER BY avg_stars DESC, n_ratings DESC, business_id))::INTEGER
        AS position,
    business_id, n_ratings, avg_stars
FROM rated
QUALIFY position <= 5
