WITH latest AS (
    SELECT * FROM delivered_businesses QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
),
compared AS (
    SELECT b.business_id AS old_id, e.business_id AS new_id,
        concat_ws(',',
            CASE WHEN b.address IS DISTINCT FROM e.address THEN 'address' END,
            CASE WHEN b.categories IS DISTINCT FROM e.categories THEN 'categories' END,
            CASE WHEN b.city IS DISTINCT FROM e.city THEN 'city' END,
            CASE WHEN b.name IS DISTINCT FROM e.name THEN 'name' END,
            CASE WHEN b.postal_code IS DISTINCT FROM e.postal_code THEN 'postal_code' END,
            CASE WHEN b.state IS DISTINCT FROM e.state THEN 'state' END
        ) AS differing
    FROM businesses b FULL JOIN latest e ON e.business_id = b.business_id
)
SELECT coalesce(old_id, new_id) AS business_id,
    CASE
        WHEN old_id IS NULL THEN 'new'
        WHEN new_id IS NULL THEN 'missing'
        WHEN differing = '' THEN 'same'
        ELSE 'changed'
    END AS status,
    CASE WHEN status = 'changed' THEN differing END AS changed_fields
FROM compared
