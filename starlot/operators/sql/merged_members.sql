-- The stored dimensions after the source table is merged into them, without the new keys.
SELECT coalesce(old.dimension, fresh.dimension) AS dimension,
       old.member_key AS prior_key,
       coalesce(old.member_id, fresh.member_id) AS member_id,
       CASE WHEN fresh.dimension IS NULL THEN old.member_label ELSE fresh.member_label END AS member_label
FROM $stored_members AS old
FULL JOIN $source_members AS fresh
  ON old.dimension = fresh.dimension AND old.member_id IS NOT DISTINCT FROM fresh.member_id
