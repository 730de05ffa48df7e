SELECT business_id, 'null_location' AS rule FROM businesses
WHERE latitude IS NULL OR longitude IS NULL OR state IS NULL OR city IS NULL OR postal_code IS NULL OR address IS NULL
UNION ALL
SELECT business_id, 'bad_coordinates' FROM businesses
WHERE abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)
UNION ALL
SELECT business_id, 'bad_stars' FROM businesses WHERE stars < 1 OR stars > 5 OR isnan(stars)
UNION ALL
SELECT business_id, 'negative_count' FROM businesses WHERE review_count < 0
UNION ALL
SELECT business_id, 'no_categories' FROM businesses WHERE categories IS NULL OR categories = ''
UNION ALL
SELECT business_id, 'repeated_category' FROM businesses
WHERE list_unique(string_split(categories, ', ')) < len(string_split(categories, ', '))
UNION ALL
SELECT business_id, 'near_miss_food' FROM businesses ANTI JOIN food USING (business_id)
WHERE list_has_any(
    [translate(trim(piece, ' '), 'ADFOST', 'adfost') FOR piece IN string_split(categories, ',')], ['food', 'fast food']
)
