WITH states AS (
    SELECT business_id, NULL::TIMESTAMP AS valid_from, true AS alive,
        struct_pack(address, city, state, postal_code, categories, stars) AS tracked
    FROM businesses
    UNION ALL
    SELECT business_id, changed_at, op <> 'delete', struct_pack(address, city, state, postal_code, categories, stars)
    FROM business_changes
    QUALIFY row_number() OVER (PARTITION BY business_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
    QUALIFY alive <> coalesce(lag(alive) OVER w, false) OR (alive AND tracked IS DISTINCT FROM lag(tracked) OVER w)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY business_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY valid_from NULLS FIRST))::INTEGER AS version,
    tracked.*, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE alive
