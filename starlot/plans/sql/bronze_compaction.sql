SELECT sale_year, sale_month, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
       min(date_id) AS min_date_id, max(date_id) AS max_date_id
FROM $batches
GROUP BY sale_year, sale_month
