SELECT coalesce(old.dimension, fresh.dimension) AS dimension,
       coalesce(old.member_id, fresh.member_id) AS member_id,
       fresh.member_label AS source_label,
       min(old.member_key) AS stored_key,
       CASE WHEN count(old.dimension) = 0 THEN 'new'
            WHEN count(fresh.dimension) = 0 THEN 'absent'
            WHEN bool_or(old.member_label IS DISTINCT FROM fresh.member_label) THEN 'changed'
            ELSE 'unchanged' END AS change_kind
FROM $stored_members AS old
FULL JOIN $source_members AS fresh
  ON old.dimension = fresh.dimension AND old.member_id IS NOT DISTINCT FROM fresh.member_id
GROUP BY 1, 2, 3
