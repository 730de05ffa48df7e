SELECT r.review_id, r.business_id, r.stars,
    count(*) FILTER (s.stamp::DATE < r.date) AS checkins_before,
    count(*) FILTER (s.stamp::DATE > r.date) AS checkins_after
FROM reviews r
LEFT JOIN stamps s ON s.business_id = r.business_id AND s.stamp::DATE BETWEEN r.date - 30 AND r.date + 30
WHERE r.business_id IS NOT NULL AND r.date IS NOT NULL
GROUP BY ALL
