SELECT * FROM current_reviews SEMI JOIN kept USING (business_id)
