WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM reviews SEMI JOIN food USING (business_id))
    WHERE user_id IS NOT NULL
),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_shared DESC, other_id))::INTEGER
        AS position,
    other_id, n_shared, similarity
FROM pairs
QUALIFY position <= 5
