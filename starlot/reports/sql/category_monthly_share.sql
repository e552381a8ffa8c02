WITH totals AS (
    SELECT sale_year, sale_month, split_part(model_id, '-', 1) AS model_category,
           sum(units_sold)::BIGINT AS units, sum(revenue)::BIGINT AS revenue, count(DISTINCT dealer_id) AS dealers
    FROM car_sales
    WHERE sale_year BETWEEN 1900 AND 2099 AND sale_month BETWEEN 1 AND 12
      AND revenue IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue / nullif(units, 0) AS avg_price,
       units / nullif(sum(units) OVER (PARTITION BY sale_year, sale_month), 0) AS unit_share
FROM totals
