WITH control AS (SELECT max(last_load) AS last_load FROM load_control WHERE source_name = 'car_sales'),
sales AS (
    SELECT date_id, coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false) AS valid,
           valid AND date_id > coalesce((SELECT last_load FROM control), '') AS pending
    FROM car_sales
)
SELECT (SELECT last_load FROM control) AS last_load,
       max(date_id) FILTER (valid) AS current_load,
       count(*) FILTER (pending) AS pending_rows,
       count(DISTINCT date_id) FILTER (pending) AS pending_dates,
       count(*) FILTER (valid AND NOT pending) AS older_rows,
       count(*) FILTER (NOT valid) AS invalid_rows
FROM sales
