WITH written AS (
    SELECT DISTINCT change_id, review_id, business_id, changed_at FROM review_changes WHERE op = 'insert'
),
versions AS (
    SELECT *, 'insert' AS op FROM businesses UNION ALL BY NAME SELECT * FROM business_changes
)
SELECT w.change_id, w.review_id, w.business_id,
    v.change_id AS business_change_id,
    coalesce(v.op <> 'delete', false) AS found,
    CASE WHEN found THEN v.city END AS city,
    CASE WHEN found THEN v.categories END AS categories,
    CASE WHEN found THEN v.stars END AS business_stars
FROM written w
LEFT JOIN versions v ON v.business_id = w.business_id AND coalesce(v.changed_at <= w.changed_at, true)
QUALIFY row_number() OVER (PARTITION BY w.change_id ORDER BY v.changed_at DESC NULLS LAST, v.change_id DESC) = 1
