WITH days AS (
    SELECT date, count(*) >= greatest(median(count(*)) OVER () / 10, 2) AS ordinary FROM dated_events GROUP BY date
),
today AS (
    SELECT coalesce(max(date) FILTER (ordinary), list(date ORDER BY date)[count(*) // 2 + 1]) FROM days
)
SELECT *, coalesce(days_silent > 365, false) AS dormant,
    CASE WHEN days_silent IS NULL THEN 'never_active' WHEN dormant THEN 'dormant' ELSE 'active' END AS status
FROM (
    SELECT business_id,
        min(date) FILTER (kind = 'review') AS first_review, max(date) FILTER (kind = 'review') AS last_review,
        min(date) FILTER (kind = 'tip') AS first_tip, max(date) FILTER (kind = 'tip') AS last_tip,
        min(date) FILTER (kind = 'checkin') AS first_checkin, max(date) FILTER (kind = 'checkin') AS last_checkin,
        ((FROM today) - max(date))::INTEGER AS days_silent
    FROM kept LEFT JOIN (FROM dated_events WHERE date <= (FROM today)) USING (business_id)
    GROUP BY business_id
)
