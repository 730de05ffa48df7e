SELECT table_name, row_count - CASE table_name
    WHEN 'users' THEN (SELECT count(*) FROM site_users SEMI JOIN erasure_requests USING (user_id))
    WHEN 'review' THEN (
        SELECT count(*) FROM feedback SEMI JOIN kept USING (business_id) SEMI JOIN erasure_requests USING (user_id)
    )
    ELSE 0 END AS row_count
FROM star_row_counts
