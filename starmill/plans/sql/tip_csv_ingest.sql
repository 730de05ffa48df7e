SELECT business_id, compliment_count, date, text, user_id, reason IS NOT NULL AS damaged FROM delivered_tips
