SELECT * FROM keyed_feedback WHERE is_tip
