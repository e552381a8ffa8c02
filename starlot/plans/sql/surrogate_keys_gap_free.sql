WITH stored AS $stored_members
SELECT dimension, member_id,
       row_number() OVER (PARTITION BY dimension ORDER BY member_id NULLS FIRST)
           + (SELECT coalesce(max(member_key), 0) FROM stored WHERE stored.dimension = fresh.dimension) AS member_key
FROM $source_members AS fresh
WHERE NOT EXISTS (
    SELECT 1 FROM stored WHERE stored.dimension = fresh.dimension AND stored.member_id IS NOT DISTINCT FROM fresh.member_id
)
