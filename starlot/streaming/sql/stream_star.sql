SELECT branch_id, dealer_id, date_id, model_id, revenue, units_sold, rev_per_unit
FROM $refined_batches
WHERE delivery_no IS NOT NULL AND regexp_full_match(date_id, 'DT[0-9]{5}')
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY branch_id, dealer_id, date_id, model_id)
