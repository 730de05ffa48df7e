WITH fates AS (
    SELECT is_tip,
        CASE
            WHEN business_id IN (SELECT business_id FROM kept) THEN 'kept'
            WHEN business_id IN (SELECT business_id FROM food) THEN 'no_location'
            WHEN business_id IN (SELECT business_id FROM businesses) THEN 'not_food'
            ELSE 'no_business'
        END AS fate
    FROM feedback
)
SELECT is_tip,
    count(fate) AS rows_before,
    count(*) FILTER (fate = 'no_business') AS no_business,
    count(*) FILTER (fate = 'not_food') AS not_food,
    count(*) FILTER (fate = 'no_location') AS no_location,
    count(*) FILTER (fate = 'kept') AS rows_after
FROM (VALUES (false), (true)) feeds (is_tip) LEFT JOIN fates USING (is_tip)
GROUP BY is_tip
