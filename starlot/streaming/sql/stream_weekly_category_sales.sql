SELECT date_trunc('week', sale_date)::DATE AS week_start, split_part(model_id, '-', 1) AS model_category,
       count(*) AS sale_rows, sum(units_sold)::BIGINT AS units, sum(revenue)::BIGINT AS revenue
FROM $calendar_batches
WHERE delivery_no IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
