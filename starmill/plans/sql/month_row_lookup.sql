SELECT * EXCLUDE (business_id, year) FROM month_rows WHERE year_id = 1
