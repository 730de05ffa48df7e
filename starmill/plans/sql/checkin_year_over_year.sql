WITH months AS (
    SELECT business_id, year(stamp) AS year, month(stamp) AS month, count(*) AS n FROM stamps GROUP BY ALL
),
spans AS (
    SELECT business_id, unnest(generate_series(min(year), max(year))) AS year FROM months GROUP BY business_id
),
years AS (
    SELECT business_id, year, coalesce(sum(n), 0)::BIGINT AS n_checkins, first(month ORDER BY n DESC, month) AS peak
    FROM spans LEFT JOIN months USING (business_id, year)
    GROUP BY business_id, year
)
SELECT business_id, year::INTEGER AS year, n_checkins,
    lag(n_checkins) OVER (PARTITION BY business_id ORDER BY year) AS previous_checkins,
    (n_checkins - previous_checkins) / nullif(previous_checkins, 0) AS growth,
    peak::INTEGER AS peak_month
FROM years
