SELECT business_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    count(*) FILTER (kind = 'review') AS n_reviews,
    count(*) FILTER (kind = 'tip') AS n_tips,
    count(*) FILTER (kind = 'checkin') AS n_checkins,
    avg(stars) AS avg_stars
FROM (
    SELECT business_id, date, stars, 'review' AS kind FROM reviews
    UNION ALL SELECT business_id, date, NULL, 'tip' FROM tips
    UNION ALL SELECT business_id, stamp::DATE, NULL, 'checkin' FROM stamps
) SEMI JOIN kept USING (business_id)
WHERE date IS NOT NULL
GROUP BY ALL
