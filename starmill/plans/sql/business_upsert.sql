SELECT business_id, name, latitude, longitude, state, city, postal_code, address,
    stars, review_count, categories, change_id AS last_change_id
FROM current_businesses
