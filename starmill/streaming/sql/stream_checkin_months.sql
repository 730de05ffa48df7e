SELECT business_id, year(stamp)::INTEGER AS year, month(stamp)::INTEGER AS month, count(*) AS n_checkins
FROM delivered_stamps
GROUP BY ALL
