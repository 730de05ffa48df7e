SELECT * FROM keyed_feedback SEMI JOIN kept USING (business_id)
