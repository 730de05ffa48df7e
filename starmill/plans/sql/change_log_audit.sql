WITH logged AS (
    SELECT 'business_changes' AS log, business_id AS id, change_id, op, changed_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (change_id, op, changed_at, received_at))))::VARCHAR AS record
    FROM (SELECT * FROM business_changes UNION ALL BY NAME SELECT * FROM businesses)
    UNION ALL
    SELECT 'review_changes', review_id, change_id, op, changed_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (change_id, op, changed_at, received_at))))::VARCHAR
    FROM (SELECT * FROM review_changes UNION ALL BY NAME SELECT * FROM reviews)
),
steps AS (
    SELECT *, lag(record) OVER history AS record_before, lag(op) OVER history AS op_before
    FROM (SELECT *, count(*) AS n_deliveries FROM logged GROUP BY ALL)
    WINDOW history AS (PARTITION BY log, id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT log, op,
    CASE
        WHEN op = 'delete' AND (record_before IS NULL OR op_before = 'delete') THEN 'nothing_to_delete'
        WHEN op = 'delete' THEN 'deleted'
        WHEN record_before IS NULL THEN 'created'
        WHEN op_before = 'delete' THEN 'revived'
        WHEN record = record_before THEN 'unchanged'
        ELSE 'changed'
    END AS effect,
    count(*) AS n_changes, sum(n_deliveries)::BIGINT AS n_deliveries
FROM steps
WHERE op IS NOT NULL
GROUP BY log, op, effect
