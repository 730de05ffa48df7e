WITH active AS (
    SELECT user_id, year(date) AS year, min(year(date)) OVER (PARTITION BY user_id) AS cohort
    FROM feedback
    WHERE user_id IS NOT NULL AND date IS NOT NULL
),
cohorts AS (SELECT cohort, count(DISTINCT user_id) AS size FROM active GROUP BY cohort)
SELECT cohort::INTEGER AS cohort_year, (year - cohort)::INTEGER AS years_since,
    count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) / size AS share
FROM active JOIN cohorts USING (cohort)
GROUP BY cohort, year, size
