SELECT attribute, regexp_replace(a.text, '(?s)^u?''(.*)''$', '\1') AS value,
    count(DISTINCT business_id) AS n_businesses, count(stars) AS n_ratings, avg(stars) AS avg_stars
FROM attribute_texts a SEMI JOIN food USING (business_id) LEFT JOIN reviews USING (business_id)
WHERE a.text <> 'None'
    AND attribute NOT IN ('BusinessParking', 'Ambience', 'GoodForMeal', 'BestNights', 'Music', 'DietaryRestrictions')
GROUP BY ALL
