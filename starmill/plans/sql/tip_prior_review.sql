SELECT t.business_id, t.user_id, t.date, t.text, r.review_id, r.stars, (t.date - r.date)::INTEGER AS days_since
FROM (SELECT *, row_number() OVER () AS tip FROM tips) t
LEFT JOIN reviews r ON r.business_id = t.business_id AND r.user_id = t.user_id AND r.date <= t.date
QUALIFY row_number() OVER (PARTITION BY tip ORDER BY r.date DESC, r.review_id DESC) = 1
