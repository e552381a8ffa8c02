SELECT sale_year, branch_name, count(*) AS sale_rows, sum(units_sold)::DOUBLE AS total_units_sold
FROM car_sales
GROUP BY sale_year, branch_name
