WITH neighbours AS (
    SELECT * FROM distances WHERE metres <= 500 AND other_id IN (SELECT business_id FROM food)
)
SELECT business_id, count(other_id) AS n_neighbours, avg(other_stars) AS neighbour_stars
FROM mapped SEMI JOIN food USING (business_id) LEFT JOIN neighbours USING (business_id)
GROUP BY business_id
