WITH surviving AS (
    SELECT * FROM $batches
    QUALIFY rank() OVER (PARTITION BY branch_id, dealer_id, date_id, model_id ORDER BY delivery_no DESC NULLS LAST) = 1
)
SELECT sale_year, branch_name, count(*) AS sale_rows, sum(units_sold)::DOUBLE AS total_units_sold
FROM surviving
GROUP BY sale_year, branch_name
