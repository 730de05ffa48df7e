SELECT DISTINCT business_id, compliment_count, date, text, user_id FROM tips
