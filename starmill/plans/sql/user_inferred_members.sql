SELECT coalesce(u.user_id, a.user_id) AS user_id, u.user_id IS NULL AS inferred,
    average_stars, fans, review_count, first_seen
FROM site_users u
FULL JOIN (
    SELECT user_id, min(date) AS first_seen FROM feedback WHERE user_id IS NOT NULL GROUP BY user_id
) a ON a.user_id = u.user_id
