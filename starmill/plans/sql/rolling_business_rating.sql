SELECT DISTINCT business_id, date,
    count(*) OVER last_year AS n_trailing,
    avg(stars) OVER last_year AS trailing_stars,
    avg(stars) OVER (PARTITION BY business_id ORDER BY date) AS lifetime_stars
FROM reviews
WHERE business_id IS NOT NULL AND date IS NOT NULL AND stars IS NOT NULL
WINDOW last_year AS (PARTITION BY business_id ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
