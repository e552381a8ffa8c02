-- The source table as fact rows under the stored dimensions' lowest keys, followed by their ids.
SELECT (SELECT min(dim_branch_key) FROM stored_dim_branch d WHERE d.branch_id = s.branch_id) AS dim_branch_key,
       (SELECT min(dim_dealer_key) FROM stored_dim_dealer d WHERE d.dealer_id = s.dealer_id) AS dim_dealer_key,
       (SELECT min(dim_date_key) FROM stored_dim_date d WHERE d.date_id = s.date_id) AS dim_date_key,
       (SELECT min(dim_model_key) FROM stored_dim_model d WHERE d.model_id = s.model_id) AS dim_model_key,
       revenue, units_sold, rev_per_unit, branch_id, dealer_id, date_id, model_id
FROM $refined_sales AS s
