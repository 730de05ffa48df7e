WITH kept_now AS (
    SELECT * FROM current_food
    WHERE COLUMNS(['latitude', 'longitude', 'state', 'city', 'postal_code', 'address']) IS NOT NULL
),
moves AS (
    SELECT business_id, 'add' AS action FROM kept_now ANTI JOIN kept USING (business_id)
    UNION ALL
    SELECT business_id, 'retract' FROM kept ANTI JOIN kept_now USING (business_id)
)
SELECT business_id, action, count(*) FILTER (NOT is_tip) AS n_reviews, count(*) FILTER (is_tip) AS n_tips
FROM moves LEFT JOIN feedback USING (business_id)
GROUP BY business_id, action
