SELECT table_name, row_count,
    CASE WHEN table_name IN ('business', 'review', 'users', 'businessCategories', 'categories')
        THEN 1 ELSE 2 END AS completed_in_run,
    0::BIGINT AS wrong_links
FROM star_row_counts
