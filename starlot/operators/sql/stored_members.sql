-- The rows of all four stored dimensions.
SELECT 'branch' AS dimension, dim_branch_key AS member_key, branch_id AS member_id, branch_name AS member_label
FROM stored_dim_branch
UNION ALL SELECT 'dealer', dim_dealer_key, dealer_id, dealer_name FROM stored_dim_dealer
UNION ALL SELECT 'model', dim_model_key, model_id, model_category FROM stored_dim_model
UNION ALL SELECT 'date', dim_date_key, date_id, NULL FROM stored_dim_date
