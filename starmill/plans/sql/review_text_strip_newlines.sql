SELECT is_tip, review_id, business_id, replace(text, chr(10), '') AS text FROM feedback
