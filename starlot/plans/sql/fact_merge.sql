WITH incoming AS (SELECT * EXCLUDE (branch_id, dealer_id, date_id, model_id) FROM $keyed_sales),
sole AS (
    SELECT * FROM incoming
    QUALIFY count(*) OVER (PARTITION BY dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key) = 1
)
SELECT * FROM stored_fact_sales ANTI JOIN sole USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
UNION ALL
SELECT sole.* FROM sole JOIN stored_fact_sales USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
UNION ALL
SELECT * FROM incoming ANTI JOIN stored_fact_sales USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
