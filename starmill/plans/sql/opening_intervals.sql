SELECT business_id, weekday, readable, open_minute, minutes_open
FROM opening_days SEMI JOIN food USING (business_id)
