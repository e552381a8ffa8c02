SELECT dimension, member_key, count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue
FROM $fact_keys AS used
ANTI JOIN $stored_members AS stored USING (dimension, member_key)
WHERE member_key IS NOT NULL
GROUP BY dimension, member_key
