WITH counted AS (
    SELECT category, month::INTEGER AS month, count(*) FILTER (month(stamp) = month) AS n_checkins
    FROM stamps JOIN food_categories USING (business_id), range(1, 13) months (month)
    GROUP BY ALL
)
SELECT *, 12 * n_checkins / sum(n_checkins) OVER (PARTITION BY category) AS season_index FROM counted
