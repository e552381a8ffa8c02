WITH names AS (
    SELECT * FROM stored_dim_branch QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY dim_branch_key) = 1
)
SELECT branch_id, date_id, names.branch_name,
       count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue, sum(units)::BIGINT AS units
FROM $flat_facts AS facts LEFT JOIN names USING (branch_id)
GROUP BY ALL
