SELECT * FROM month_rows
