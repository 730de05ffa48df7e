SELECT business_id, stamp::DATE AS date, year(stamp)::INTEGER AS year, month(stamp)::INTEGER AS month FROM stamps
