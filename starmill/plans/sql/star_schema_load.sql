SELECT table_name, row_count FROM star_row_counts
