WITH priced AS (
    SELECT branch_id, dealer_id, date_id, model_id, revenue, units_sold, revenue::DOUBLE / units_sold AS rev_per_unit
    FROM car_sales WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
)
SELECT *, median(rev_per_unit) OVER (PARTITION BY model_id) AS median_price
FROM priced
QUALIFY rev_per_unit > median_price * 3 OR rev_per_unit < median_price / 3
