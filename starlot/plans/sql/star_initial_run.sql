SELECT branch_id, CASE WHEN branch_id IS NOT NULL THEN first_value(branch_name) OVER branch END AS branch_name,
       dealer_id, CASE WHEN dealer_id IS NOT NULL THEN first_value(dealer_name) OVER dealer END AS dealer_name,
       date_id, model_id, model_category, revenue, units_sold, rev_per_unit
FROM $refined_sales
WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
WINDOW branch AS (PARTITION BY branch_id ORDER BY date_id DESC, branch_name DESC NULLS LAST),
       dealer AS (PARTITION BY dealer_id ORDER BY date_id DESC, dealer_name DESC NULLS LAST)
