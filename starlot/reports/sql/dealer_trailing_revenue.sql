WITH days AS (
    SELECT dealer_id, sale_date, coalesce(sum(revenue), 0)::BIGINT AS day_revenue
    FROM $calendar_batches
    WHERE delivery_no IS NULL AND dealer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(day_revenue) OVER span)::BIGINT AS trailing_revenue, (count(*) OVER span)::INTEGER AS trailing_days,
       (sale_date - lag(sale_date) OVER (PARTITION BY dealer_id ORDER BY sale_date))::INTEGER AS days_since_previous
FROM days
WINDOW span AS (PARTITION BY dealer_id ORDER BY sale_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
