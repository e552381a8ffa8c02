WITH texts AS (
    FROM (SELECT branch_id, dealer_id, model_id, date_id, branch_name, dealer_name, product_name FROM car_sales)
    UNPIVOT INCLUDE NULLS (value FOR source_column IN (*))
), numbers AS (
    FROM (SELECT revenue, units_sold, sale_day, sale_month, sale_year FROM car_sales)
    UNPIVOT INCLUDE NULLS (value FOR source_column IN (*))
), profiles AS (
    SELECT source_column, count(*) AS row_count, count(*) - count(value) AS null_rows,
           count(*) FILTER (regexp_full_match(value, ' *')) AS blank_rows, count(DISTINCT value) AS distinct_values,
           min(value) AS min_value, max(value) AS max_value, max(length(value))::INTEGER AS max_length
    FROM texts GROUP BY source_column
    UNION ALL
    SELECT source_column, count(*), count(*) - count(value), 0, count(DISTINCT value),
           min(value)::VARCHAR, max(value)::VARCHAR, NULL
    FROM numbers GROUP BY source_column
)
SELECT column_name AS source_column, coalesce(row_count, 0) AS row_count, coalesce(null_rows, 0) AS null_rows,
       coalesce(blank_rows, 0) AS blank_rows, coalesce(distinct_values, 0) AS distinct_values,
       min_value, max_value, max_length
FROM (DESCRIBE car_sales) LEFT JOIN profiles ON column_name = source_column
