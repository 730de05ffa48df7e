SELECT business_id, dense_rank() OVER (ORDER BY name) AS category_id, name FROM food_pieces
