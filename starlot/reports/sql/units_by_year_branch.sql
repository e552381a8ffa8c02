SELECT sale_year, branch_name, sum(units_sold)::DOUBLE AS total_units_sold
FROM car_sales
GROUP BY sale_year, branch_name
ORDER BY sale_year NULLS FIRST, total_units_sold DESC NULLS LAST, branch_name NULLS FIRST
