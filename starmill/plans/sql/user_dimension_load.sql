SELECT user_id, average_stars, cool, fans, funny, useful, review_count FROM site_users
