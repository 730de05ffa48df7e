WITH counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM food_categories)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(*) FROM food) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
