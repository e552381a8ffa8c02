SELECT branch_id, dealer_id, date_id, model_id, count(*) AS sale_rows, count(DISTINCT sale) AS distinct_rows,
       count(DISTINCT (revenue, units_sold)) AS distinct_amounts, sum(revenue)::BIGINT AS revenue
FROM car_sales AS sale
GROUP BY branch_id, dealer_id, date_id, model_id
HAVING count(*) > 1
