WITH loaded AS (SELECT * FROM $sightings WHERE delivery_no IS NULL AND booked IS NOT NULL),
ids AS (
    SELECT dimension, count(member_key) AS stored_rows, count(booked) > 0 AS sold,
           sum(revenue) FILTER (member_id IS NOT NULL) AS revenue
    FROM (SELECT * FROM $stored_members UNION ALL BY NAME SELECT * FROM loaded)
    GROUP BY dimension, member_id
)
SELECT 'dim_' || dimension AS gold_table,
       coalesce(sum(stored_rows), 0)::BIGINT AS rows_before, count(*) FILTER (sold) AS rows_after,
       count(*) FILTER (NOT sold) AS ids_dropped, count(*) FILTER (stored_rows = 0) AS ids_added,
       coalesce(sum(revenue), 0)::BIGINT AS revenue_after
FROM (VALUES ('branch'), ('dealer'), ('model'), ('date')) AS d(dimension) LEFT JOIN ids USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM stored_fact_sales), count(*), NULL, NULL, coalesce(sum(revenue), 0)::BIGINT
FROM loaded WHERE dimension = 'date'
