WITH sales AS (
    SELECT *, rank() OVER (PARTITION BY branch_id, dealer_id, date_id, model_id ORDER BY delivery_no NULLS FIRST) = 1
        AS unseen
    FROM $dated_batches
)
SELECT delivery_no, dealer_id, count(*) AS late_rows, count(*) FILTER (unseen) AS unseen_rows,
       coalesce(sum(revenue) FILTER (unseen), 0)::BIGINT AS unseen_revenue, max(watermark - day_no) AS max_days_late
FROM sales
WHERE day_no <= watermark
GROUP BY delivery_no, dealer_id
