-- Four rows per stored fact: its key in each dimension.
SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
       unnest([dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key]) AS member_key,
       revenue
FROM stored_fact_sales
