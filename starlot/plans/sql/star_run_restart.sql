WITH dated AS $dated_batches
SELECT dealer_id, count(delivery_no) = count(*) AS is_new, count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue
FROM dated
WHERE dealer_id IS NOT NULL
  AND (delivery_no IS NULL OR day_no > (SELECT coalesce(max(day_no), -1) FROM dated WHERE delivery_no IS NULL))
GROUP BY dealer_id
