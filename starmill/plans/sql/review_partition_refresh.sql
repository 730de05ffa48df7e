SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
    count(*) FILTER (is_old) AS rows_before,
    count(*) FILTER (NOT is_old) AS rows_after,
    bool_or(review_id IN (SELECT review_id FROM review_changes)) AS touched
FROM (
    SELECT review_id, date, true AS is_old FROM reviews
    UNION ALL
    SELECT review_id, date, false FROM current_reviews
)
GROUP BY 1
