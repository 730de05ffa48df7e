SELECT date_trunc('hour', changed_at) AS hour_start, op,
    count(*) AS n_changes,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT change_id, op, changed_at, received_at FROM review_changes)
GROUP BY ALL
