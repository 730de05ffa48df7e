SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM current_reviews
WHERE business_id IS NOT NULL
GROUP BY business_id
