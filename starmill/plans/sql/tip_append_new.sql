SELECT business_id, compliment_count, date, text, user_id FROM delivered_tips WHERE reason IS NULL
EXCEPT
SELECT business_id, compliment_count, date, text, user_id FROM tips
