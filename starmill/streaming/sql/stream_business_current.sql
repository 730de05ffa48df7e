SELECT business_id, change_id AS last_change_id, changed_at, op = 'delete' AS deleted,
    CASE WHEN NOT deleted THEN name END AS name,
    CASE WHEN NOT deleted THEN city END AS city,
    CASE WHEN NOT deleted THEN categories END AS categories,
    CASE WHEN NOT deleted THEN stars END AS stars
FROM last_business_changes
