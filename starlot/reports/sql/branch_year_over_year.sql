WITH years AS (
    SELECT branch_id, sale_year, coalesce(sum(units_sold), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM car_sales WHERE branch_id IS NOT NULL AND sale_year IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.units AS prior_units, earlier.revenue AS prior_revenue,
       CASE WHEN earlier.revenue > 0 THEN (this.revenue - earlier.revenue) / earlier.revenue END AS revenue_growth
FROM years AS this
LEFT JOIN years AS earlier ON this.branch_id = earlier.branch_id AND this.sale_year::BIGINT - 1 = earlier.sale_year
