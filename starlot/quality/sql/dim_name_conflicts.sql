SELECT dimension, member_id, count(*) OVER member AS name_count, (sum(count(*)) OVER member)::BIGINT AS sale_rows,
       member_label AS top_name, count(*) AS top_name_rows
FROM $sightings
WHERE delivery_no IS NULL AND dimension IN ('branch', 'dealer') AND member_id IS NOT NULL
GROUP BY dimension, member_id, member_label
WINDOW member AS (PARTITION BY dimension, member_id)
QUALIFY name_count > 1 AND row_number() OVER (member ORDER BY count(*) DESC, member_label DESC NULLS LAST) = 1
