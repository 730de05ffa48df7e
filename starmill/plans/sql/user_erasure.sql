WITH sightings AS (
    SELECT user_id, 'user' AS kind FROM site_users
    UNION ALL BY NAME
    SELECT user_id, if(is_tip, 'tip', 'review') AS kind FROM feedback SEMI JOIN kept USING (business_id)
    UNION ALL BY NAME
    SELECT user_id, requested_at AS asked FROM erasure_requests WHERE user_id IS NOT NULL
)
SELECT user_id, min(asked) AS requested_at,
    count(*) FILTER (kind = 'user') AS users_before,
    count(*) FILTER (kind = 'review') AS reviews_before,
    count(*) FILTER (kind = 'tip') AS tips_before,
    if(requested_at IS NULL, users_before, 0) AS users_after,
    if(requested_at IS NULL, reviews_before, 0) AS reviews_after,
    if(requested_at IS NULL, tips_before, 0) AS tips_after
FROM sightings
GROUP BY user_id
