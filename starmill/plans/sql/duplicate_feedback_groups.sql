SELECT is_tip, business_id, user_id, date, text, count(*) AS n_rows, min(review_id) AS first_review_id
FROM feedback
GROUP BY ALL
HAVING count(*) > 1
