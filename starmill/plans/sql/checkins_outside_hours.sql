WITH visits AS (
    SELECT business_id, NOT EXISTS (
        SELECT 1 FROM opening_days d
        WHERE d.business_id = s.business_id
            AND ((isodow(stamp) - weekday + 7) * 1440 + hour(stamp) * 60 + minute(stamp) - open_minute) % 10080
                < minutes_open
    ) AS outside
    FROM stamps s
)
SELECT business_id, count(outside) AS n_checkins, count(*) FILTER (outside) AS n_outside
FROM (SELECT DISTINCT business_id FROM opening_days WHERE readable) LEFT JOIN visits USING (business_id)
GROUP BY business_id
