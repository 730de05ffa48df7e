SELECT review_id, business_id, stars, date,
    CASE WHEN length(text) > 20 THEN left(text, 17) || '...' ELSE text END AS short_text,
    text
FROM reviews
ORDER BY review_id
LIMIT 20
