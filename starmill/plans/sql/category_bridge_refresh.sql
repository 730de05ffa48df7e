SELECT business_id, name, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after
FROM (
    SELECT business_id, name, true AS is_old FROM food_pieces
    UNION ALL
    SELECT business_id, unnest(string_split(categories, ', ')), false FROM current_food
)
GROUP BY business_id, name
HAVING rows_before <> rows_after
