SELECT * EXCLUDE (line_id, line) FROM delivered_businesses
