SELECT DISTINCT latitude, longitude, state, city, postal_code, address, location_id FROM numbered_food
