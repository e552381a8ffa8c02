WITH loaded AS (
    SELECT *, max(delivery_no) OVER (PARTITION BY branch_id, dealer_id, date_id, model_id) AS last_delivery
    FROM $refined_batches
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
)
SELECT branch_id, CASE WHEN branch_id IS NOT NULL THEN first_value(branch_name) OVER branch END AS branch_name,
       dealer_id, CASE WHEN dealer_id IS NOT NULL THEN first_value(dealer_name) OVER dealer END AS dealer_name,
       date_id, model_id, revenue, units_sold, last_delivery IS NOT DISTINCT FROM 3 AS restored
FROM loaded
WHERE delivery_no IS DISTINCT FROM 3
WINDOW branch AS (PARTITION BY branch_id
                  ORDER BY delivery_no DESC NULLS LAST, date_id DESC, branch_name DESC NULLS LAST),
       dealer AS (PARTITION BY dealer_id
                  ORDER BY delivery_no DESC NULLS LAST, date_id DESC, dealer_name DESC NULLS LAST)
QUALIFY rank() OVER (PARTITION BY branch_id, dealer_id, date_id, model_id ORDER BY delivery_no DESC NULLS LAST) = 1
