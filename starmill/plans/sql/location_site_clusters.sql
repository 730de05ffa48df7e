WITH RECURSIVE links AS MATERIALIZED (
    SELECT business_id AS member, other_id FROM distances WHERE metres <= 30
),
reached (business_id, member) AS (
    SELECT business_id, business_id FROM mapped
    UNION
    SELECT business_id, other_id FROM reached JOIN links USING (member)
)
SELECT business_id, min(member) AS site_id, count(*) AS site_size FROM reached GROUP BY business_id
