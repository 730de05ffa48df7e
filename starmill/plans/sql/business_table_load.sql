SELECT business_id, business_number AS schedule_id, location_id, stars, review_count,
    latitude, longitude, state, city, postal_code, address, hours.Monday AS monday
FROM numbered_food SEMI JOIN kept USING (business_id)
