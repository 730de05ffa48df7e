SELECT business_id, location_id,
    count(*) OVER (PARTITION BY location_id) AS n_at_location,
    business_id IN (SELECT business_id FROM kept) AS complete
FROM numbered_food
