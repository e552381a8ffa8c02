WITH members AS $stored_members, facts AS (
    SELECT f.*, m.member_key IS NOT NULL AS resolved
    FROM $fact_keys AS f LEFT JOIN members AS m ON f.dimension = m.dimension AND f.member_key = m.member_key
), repeated AS (
    SELECT dimension FROM members WHERE member_id IS NOT NULL GROUP BY dimension, member_id HAVING count(*) > 1
), unused AS (SELECT dimension FROM members ANTI JOIN facts USING (dimension, member_key))
SELECT name AS dimension,
       (SELECT count(*) FROM members WHERE dimension = name AND member_id IS NULL) AS null_id_members,
       (SELECT count(*) FROM repeated WHERE dimension = name) AS repeated_ids,
       (SELECT count(*) FROM unused WHERE dimension = name) AS unused_members,
       (SELECT count(*) FROM facts WHERE dimension = name AND member_key IS NULL) AS null_key_rows,
       (SELECT count(member_key) FROM facts WHERE dimension = name AND NOT resolved) AS dangling_rows,
       (SELECT count(*) FROM facts WHERE dimension = name AND resolved) AS resolved_rows,
       (SELECT coalesce(sum(revenue), 0) FROM facts WHERE dimension = name AND NOT resolved)::BIGINT
           AS unresolved_revenue
FROM (VALUES ('branch'), ('dealer'), ('model'), ('date')) AS d(name)
