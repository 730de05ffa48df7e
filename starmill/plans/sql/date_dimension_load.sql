WITH days AS (
    SELECT unnest(range(make_date(year, 1, 1), make_date(year + 1, 1, 1), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT year(date) AS year FROM dated_events)
)
SELECT strftime(date, '%Y%m%d')::INTEGER AS date_id, date,
    year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
    week(date)::INTEGER AS iso_week, isodow(date)::INTEGER AS weekday,
    count(*) FILTER (kind = 'review') AS n_reviews,
    count(*) FILTER (kind = 'tip') AS n_tips,
    count(*) FILTER (kind = 'checkin') AS n_checkins
FROM days LEFT JOIN dated_events USING (date)
GROUP BY date
