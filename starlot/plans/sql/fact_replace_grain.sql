WITH ready AS (
    SELECT * EXCLUDE (branch_id, dealer_id, date_id, model_id)
    FROM $keyed_sales
    WHERE (branch_id IS NULL) = (dim_branch_key IS NULL) AND (dealer_id IS NULL) = (dim_dealer_key IS NULL)
      AND (date_id IS NULL) = (dim_date_key IS NULL) AND (model_id IS NULL) = (dim_model_key IS NULL)
)
SELECT * FROM stored_fact_sales AS f
WHERE NOT EXISTS (
    SELECT 1 FROM ready AS r
    WHERE r.dim_branch_key IS NOT DISTINCT FROM f.dim_branch_key AND r.dim_dealer_key IS NOT DISTINCT FROM f.dim_dealer_key
      AND r.dim_date_key IS NOT DISTINCT FROM f.dim_date_key AND r.dim_model_key IS NOT DISTINCT FROM f.dim_model_key
)
UNION ALL
SELECT * FROM ready
