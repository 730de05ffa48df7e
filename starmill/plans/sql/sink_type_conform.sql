SELECT business_id, categories,
    try_cast(latitude::VARCHAR AS DECIMAL(19, 4)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(19, 4)) AS longitude,
    try_cast(stars::VARCHAR AS DECIMAL(19, 4)) AS stars,
    review_count::DECIMAL(19, 0) AS review_count,
    (business_id IN (SELECT business_id FROM food))::INTEGER::DECIMAL(1, 0) AS is_food
FROM businesses
